"""Reading the catalogue: one table per entity (Parquet, or delimited text), named by file stem."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlog import preset


def load_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One catalogue table as delivered (codes and dates as text, ids as longs).

    ``fmt`` is 'parquet' (``<name>.parquet``) or 'csv' (``<name>.csv``, a
    headered ';'-separated file read by :func:`read_csv_table`).
    """
    base = tables_dir.rstrip("/")
    if fmt == "csv":
        return read_csv_table(spark, f"{base}/{name}.csv")
    return spark.read.parquet(f"{base}/{name}.parquet")


def load_catalogue(
    spark: SparkSession, tables_dir: str, names: list[str] | None = None, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Mapping of table name to DataFrame; nothing is read until an action runs."""
    names = names or preset.EVENT_TABLES
    return {n: load_table(spark, tables_dir, n, fmt) for n in names}


def list_catalogue(spark: SparkSession, folder: str, extension: str = "csv") -> dict[str, str]:
    """Files of a folder that form a catalogue: name stem to path.

    Names must end in ``extension`` (no dot required, as exports are named
    inconsistently); names starting with '._' (resource forks), '_' or '.'
    are skipped.  Not recursive.  Listed through Hadoop's FileSystem API.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() or not name.endswith(extension) or name.startswith(("._", "_", ".")):
            continue
        stem = name[: name.rfind(".")] if "." in name else name
        out[stem] = st.getPath().toString()
    return out


def read_csv_table(
    spark: SparkSession,
    path: str,
    types: dict[str, str] | None = None,
    sep: str = ";",
    multiline: bool = True,
    null_tokens: list[str] | None = None,
) -> DataFrame:
    """A headered delimited text table, every column read as text, then typed by name.

    Fields may be quoted with '"' (quotes doubled inside) and then hold the
    separator and line breaks; nothing is trimmed.  Empty fields and the
    usual null tokens become null.  Columns named in ``types`` are cast with
    ``try_cast`` (unparseable text becomes null); the rest stay text, so codes
    keep their leading zeros.  Line ends are LF or CR LF, one style per file
    (detected from the first line).  ``multiline`` must stay on when quoted
    fields may span lines; a file is then read by one task, so convert large
    text catalogues to Parquet once.
    """
    types = preset.CATALOGUE_TYPES if types is None else types
    tokens = list(preset.CSV_NULL_TOKENS if null_tokens is None else null_tokens) + [""]
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    cols = []
    for c in raw.columns:
        v = F.when(F.col(f"`{c}`").isin(tokens), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`"))
        cols.append((v.try_cast(types[c]) if c in types else v).alias(c))
    return raw.select(*cols)


def read_case_ids(spark: SparkSession, path: str, column: str = "cig_ted") -> DataFrame:
    """An outside id list: a headered comma-separated file, ids as text, repeats kept."""
    return read_csv_table(spark, path, types={}, sep=",").select(column)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns; nulls compare equal, and so do NaNs."""
    return df.dropDuplicates()


def row_digest(df: DataFrame) -> dict[str, Column]:
    """Two columns of 64 bits each that stand for a whole row; nulls are marked, as a hash skips them."""
    content = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    return {f"_id{i}": F.xxhash64(F.lit(i), *content) for i in (1, 2)}


def dedup_keeping(df: DataFrame, columns: list[str]) -> DataFrame:
    """Some columns of the distinct rows; a digest stands for the others, which are not moved."""
    digest = row_digest(df)
    return dedup_rows(df.select(*columns, *[c.alias(name) for name, c in digest.items()])).drop(*digest)


def dedup_ignoring(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct rows over all columns but ``cols`` (dropped from the result)."""
    return df.drop(*cols).dropDuplicates()


def exclude_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the listed columns that exist."""
    return df.drop(*[c for c in cols if c in df.columns])
