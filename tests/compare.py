"""Comparison of a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "tender_notices", "awards", "publications", "contract_starts", "progress_states",
    "suspensions", "variants", "subcontracts", "contract_ends", "contracting_authorities",
    "ted_matches", "csv_exports",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return ("0",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0",)
        return ("f", v)
    if isinstance(v, (pd.Timestamp,)):
        if pd.isna(v):
            return ("0",)
        return ("t", v.to_datetime64().astype("datetime64[us]").astype("int64").item())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2:
            return ("m", tuple(sorted((k, _norm(x)) for k, x in v)))
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", int(v))
    if isinstance(v, int):
        return ("f", float(v))
    try:
        if pd.isna(v):
            return ("0",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return _norm(pd.Timestamp(v))
    return ("s", str(v))


def _rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None))


def _close(a, b, rel: float) -> bool:
    if a[0] == "f" and b[0] == "f":
        return a[1] == b[1] or abs(a[1] - b[1]) <= rel * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] in ("l", "m") and b[0] == a[0]:
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    if a[0] == "m" or isinstance(a[0], str) and isinstance(a, tuple) and len(a) == 2 and isinstance(a[1], tuple) and a[0] not in ("s", "t", "b"):
        pass
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == 2 and isinstance(a[0], str) and isinstance(b[0], str) and a[0] == b[0] and a[0] not in ("s", "t", "b", "f", "l", "m", "0"):
        return _close(a[1], b[1], rel)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality by position of columns; floats within ``rel``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs expected {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
