"""Column expressions for the literal text cleaning of catalogue values.

All replacements are literal, case-sensitive, global and ordered, and nothing
is trimmed, so 'SERVIZI E LAVORI' becomes 'S E W' and 'sezione regionale
lazio' stays as it is.  Null stays null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlog import preset


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_literals(col: str | Column, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply literal replacements one after the other."""
    out = _col(col)
    for search, repl in pairs:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return out


def remove_literal(col: str | Column, text: str) -> Column:
    """Remove every occurrence of ``text``."""
    return replace_literals(col, [(text, "")])


def clean_sector(col: str | Column = "settore") -> Column:
    out = _col(col)
    for text in preset.SECTOR_REMOVALS:
        out = remove_literal(out, text)
    return out


def normalize_region(col: str | Column = "sezione_regionale") -> Column:
    """Strip the regional-section prefix and shorten the autonomous provinces."""
    return replace_literals(col, preset.REGION_REPLACEMENTS)


def recode_contract_type(col: str | Column = "oggetto_principale_contratto") -> Column:
    """Recode works, services and supplies to W, S and U; other text passes."""
    return replace_literals(col, preset.CONTRACT_TYPE_REPLACEMENTS)


def code_prefix(col: str | Column, n: int = 2) -> Column:
    """First ``n`` characters of a code; null stays null."""
    return F.substring(_col(col), 1, n)


def presence_flag(col: str | Column) -> Column:
    """'1' when the value is present, else '0'."""
    return F.when(_col(col).isNotNull(), F.lit("1")).otherwise(F.lit("0"))


def nan_to_null(col: str | Column) -> Column:
    """Turn a floating NaN into SQL NULL."""
    c = _col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def missing(col: str | Column, is_floating: bool) -> Column:
    """True when a value is missing: null, or NaN for floating columns."""
    c = _col(col)
    return (c.isNull() | F.isnan(c)) if is_floating else c.isNull()
