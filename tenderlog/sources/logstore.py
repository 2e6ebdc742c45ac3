"""Storing event logs between stages and reading them back with fixed types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlog.sources.catalogue import dedup_rows

LOG_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("oggetto_principale_contratto", T.StringType()),
        T.StructField("accordo_quadro", T.StringType()),
        T.StructField("importo_lotto", T.DoubleType()),
        T.StructField("cpv_division", T.StringType()),
        T.StructField("sezione_regionale", T.StringType()),
        T.StructField("cod_tipo_scelta_contraente", T.StringType()),
        T.StructField("cod_modalita_realizzazione", T.StringType()),
        T.StructField("case_len", T.LongType()),
    ]
)
#: Time values of the sources, classified; see :func:`tenderlog.operators.events.classify_times`.
STAGED_SCHEMA = T.StructType(LOG_SCHEMA.fields[:-1])
for _name in ("table_name", "column_name", "time_text", "kind"):
    STAGED_SCHEMA = STAGED_SCHEMA.add(_name, T.StringType())


def conform_log(log: DataFrame) -> DataFrame:
    """The log's columns in order, cast to the fixed log types."""
    return log.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields])


def write_event_log(log: DataFrame, path: str, sort: bool = True) -> None:
    """Write a log as Parquet, replacing any earlier copy.

    With ``sort`` the files hold the rows in delivered order: a global
    range-partitioned sort on case id then case order, so a hot case is
    split across files rather than landing in one task.
    """
    from tenderlog.operators.cases import log_order

    out = conform_log(log)
    if sort:
        out = out.orderBy(*log_order())
    out.write.mode("overwrite").parquet(path)


def read_event_log(spark: SparkSession, path: str, dedup: bool = True) -> DataFrame:
    """Read a stored log with its fixed schema (no inference); optionally distinct rows."""
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    return dedup_rows(df) if dedup else df


def write_delimited(df: DataFrame, path: str, sep: str = ";", single_file: bool = False) -> None:
    """Write a headered, delimited text table that keeps values intact.

    Nulls are empty fields, fields holding the separator, a quote or a line
    break are quoted with inner quotes doubled, and nothing is trimmed.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, sep: str = ";", line_breaks: bool = True) -> DataFrame:
    """Read a headered, delimited text table written by :func:`write_delimited` as text.

    Without ``line_breaks`` in any value many tasks share a large file; with them one
    task reads it, since only its beginning tells which breaks are quoted.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
