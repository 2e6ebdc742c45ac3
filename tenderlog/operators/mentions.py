"""Which ids occur in which texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALL, LARGE = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _same_case(text: Column) -> Column:
    """Only A-Z are folded, so that no other letter turns into one of an id."""
    return F.translate(text, SMALL, LARGE)


def mentioned_ids(texts: DataFrame, text: str, name: str, ids: DataFrame, id_col: str) -> DataFrame:
    """Each pair of an id and the ``name`` of a text that mentions it, once.

    An id of letters A-Z and digits is mentioned where it stands alone in any
    case, with no letter or digit at either side. So every text is cut into its
    words once, and these meet the ids in a join, whatever their number. Ids with
    other characters are not looked for.
    """
    words = F.explode(F.array_distinct(F.regexp_extract_all(_same_case(F.col(text)), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))))
    wanted = ids.select(id_col).where(F.col(id_col).rlike(r"^[A-Za-z0-9]+\z")).distinct()
    found = texts.select(name, words.alias("_word")).where(F.col("_word").rlike(r"^[A-Z0-9]+\z"))
    return found.join(wanted.withColumn("_word", _same_case(F.col(id_col))), "_word").select(id_col, name).distinct()
