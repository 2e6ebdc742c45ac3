"""From catalogue tables to events: cleaning, cohort selection and extraction.

Every source is deduplicated on all its columns *before* anything is
projected, so rows that differ only in an unused column (for example a
reloaded record with another load time) give two identical events, and both
count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlog import preset
from tenderlog.functions import (
    clean_sector,
    code_prefix,
    nan_to_null,
    normalize_region,
    parse_event_time,
    presence_flag,
    recode_contract_type,
)
from tenderlog.sources.catalogue import dedup_keeping, dedup_rows, row_digest

EVENT_COLUMNS = ["case_id", "event_name", "event_timestamp"] + preset.CASE_ATTRIBUTES
_ATTR_TYPES = {"importo_lotto": "double"}


def clean_notices(notices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct notice rows with literal cleaning and two derived attributes.

    Deduplication comes first, so rows that only become equal through cleaning
    stay separate.  ``cpv_division`` is the product code's first two
    characters and ``accordo_quadro`` flags a framework-agreement parent.

    With ``columns`` only these are kept, and a digest stands for the rest of
    each row while repeated rows are dropped, so long texts are not moved.
    """
    digest = row_digest(notices)
    cleaned = (
        (dedup_rows(notices) if columns is None else notices.withColumns(digest))
        .withColumn("settore", clean_sector("settore"))
        .withColumn("sezione_regionale", normalize_region("sezione_regionale"))
        .withColumn(
            "oggetto_principale_contratto",
            recode_contract_type("oggetto_principale_contratto"),
        )
        .withColumn("importo_lotto", nan_to_null("importo_lotto"))
        .withColumn("cpv_division", code_prefix("cod_cpv", 2))
        .withColumn("accordo_quadro", presence_flag("cig_accordo_quadro"))
    )
    return cleaned if columns is None else dedup_rows(cleaned.select(*columns, *digest)).drop(*digest)


def filter_in(df: DataFrame, conditions: dict[str, list[str]]) -> DataFrame:
    """AND of exact IN-lists; a null fails and an empty list keeps nothing."""
    return df.where(passes(conditions))


def passes(conditions: dict[str, list[str]]) -> Column:
    preds = [
        (F.col(c).isin(values) if values else F.lit(False)) for c, values in conditions.items()
    ]
    return F.coalesce(reduce(lambda a, b: a & b, preds, F.lit(True)), F.lit(False))


def exclude_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Row-level NOT IN that keeps nulls."""
    return df.where(F.col(col).isNull() | ~F.col(col).isin(values))


def cohort_case_ids(clean: DataFrame, conditions: dict[str, list[str]] | None = None) -> DataFrame:
    """Distinct case ids with at least one cleaned notice row passing the cohort."""
    conditions = preset.COHORT_FILTERS if conditions is None else conditions
    return filter_in(clean, conditions).select("cig").distinct()


def _null_attributes() -> list[Column]:
    return [F.lit(None).cast(_ATTR_TYPES.get(a, "string")).alias(a) for a in preset.CASE_ATTRIBUTES]


def extract_events(
    df: DataFrame,
    time_col: str,
    activity: str,
    case_col: str = preset.CASE_COL,
    with_attributes: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """One event per row whose time text is readable.

    ``case_id`` is the case column unchanged, ``event_name`` the activity and
    ``event_timestamp`` the parsed time.  Notice rows carry the seven cleaned
    case attributes; other sources carry nulls.  ``keep`` names extra source
    columns to carry along (for example the load time).
    """
    attrs = [F.col(a) for a in preset.CASE_ATTRIBUTES] if with_attributes else _null_attributes()
    extra = [F.col(c) for c in (keep or [])]
    return df.select(
        F.col(case_col).alias("case_id"),
        F.lit(activity).alias("event_name"),
        parse_event_time(time_col).alias("event_timestamp"),
        *attrs,
        *extra,
    ).where(F.col("event_timestamp").isNotNull())


def extract_table_events(
    df: DataFrame,
    columns: list[tuple[str, str]],
    case_col: str = preset.CASE_COL,
    keep: list[str] | None = None,
) -> DataFrame:
    """All events of one lifecycle table, one scan for all its time columns.

    ``columns`` pairs each time column with its activity.  Rows with no
    readable time at all are dropped first; that filter only reads the row's
    own columns, so Spark applies it before the deduplication shuffle.
    """
    if len(columns) == 1:
        time_col, activity = columns[0]
        return extract_events(df, time_col, activity, case_col=case_col, keep=keep)
    any_time = reduce(lambda a, b: a | b, [parse_event_time(c).isNotNull() for c, _ in columns])
    pairs = F.array(
        *[F.struct(F.lit(a).alias("event_name"), parse_event_time(c).alias("event_timestamp")) for c, a in columns]
    )
    extra = [F.col(c) for c in (keep or [])]
    return (
        df.where(any_time)
        .select(F.col(case_col).alias("case_id"), F.inline(pairs), *_null_attributes(), *extra)
        .where(F.col("event_timestamp").isNotNull())
    )


def lifecycle_events(sources: dict[str, DataFrame], keep: list[str] | None = None) -> DataFrame:
    """Events of every lifecycle table, each table scanned once."""
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, time_col, activity in preset.EVENT_SOURCES:
        if table != preset.NOTICES:
            by_table.setdefault(table, []).append((time_col, activity))
    return union_events(
        [extract_table_events(sources[t], cols, keep=keep) for t, cols in by_table.items()]
    )


def union_events(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned by name; absent columns become null."""
    if not frames:
        raise ValueError("no event source given")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def distinct_sources(tables: dict[str, DataFrame], columns: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Each event table reduced to its distinct rows; notices also cleaned.

    With ``columns``, only the tables named there, each with these columns alone.
    """
    if columns is None:
        return {name: clean_notices(df) if name == preset.NOTICES else dedup_rows(df) for name, df in tables.items()}
    return {
        name: clean_notices(tables[name], kept) if name == preset.NOTICES else dedup_keeping(tables[name], kept)
        for name, kept in columns.items()
    }


def raw_events(
    sources: dict[str, DataFrame],
    keep: list[str] | None = None,
    notices_filter: dict[str, list[str]] | None = None,
) -> DataFrame:
    """All dated events of all sources (``sources`` from :func:`distinct_sources`).

    With ``notices_filter`` only notice rows passing those conditions give
    notice events; lifecycle events are never filtered here.
    """
    notices = sources[preset.NOTICES]
    if notices_filter is not None:
        notices = filter_in(notices, notices_filter)
    notice_time, notice_activity = [(c, a) for t, c, a in preset.EVENT_SOURCES if t == preset.NOTICES][0]
    frames = [
        extract_events(notices, notice_time, notice_activity, with_attributes=True, keep=keep),
        lifecycle_events(sources, keep=keep),
    ]
    return union_events(frames)


STAGED_COLUMNS = EVENT_COLUMNS + ["table_name", "column_name", "time_text", "kind"]


def classify_times(
    sources: dict[str, DataFrame],
    cohort: dict[str, list[str]] | None = None,
    event_sources: list[tuple[str, str, str]] | None = None,
) -> DataFrame:
    """Every present time value of every source, classified in one pass per source.

    ``kind`` is 'notice' (a readable notice time of a row passing the cohort),
    'notice_outside_cohort', 'lifecycle' (a readable lifecycle time) or
    'unreadable' (present text that is not a readable time, from any row).  Rows carry the event columns and
    the table, column and raw text, so one write holds both the events and the
    quarantine, and each source is scanned and deduplicated once.
    """
    cohort = preset.COHORT_FILTERS if cohort is None else cohort
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, time_col, activity in event_sources or preset.EVENT_SOURCES:
        by_table.setdefault(table, []).append((time_col, activity))
    frames = []
    for table, cols in by_table.items():
        df = sources[table]
        is_notice = table == preset.NOTICES
        present = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c, _ in cols])
        items = F.array(
            *[
                F.struct(
                    F.lit(a).alias("event_name"),
                    parse_event_time(c).alias("event_timestamp"),
                    F.lit(c).alias("column_name"),
                    F.col(c).alias("time_text"),
                )
                for c, a in cols
            ]
        )
        attrs = [F.col(a) for a in preset.CASE_ATTRIBUTES] if is_notice else _null_attributes()
        in_cohort = passes(cohort) if is_notice else F.lit(False)
        readable_kind = (
            F.when(F.col("_cohort"), F.lit("notice")).otherwise(F.lit("notice_outside_cohort"))
            if is_notice
            else F.lit("lifecycle")
        )
        kind = F.when(F.col("event_timestamp").isNull(), F.lit("unreadable")).otherwise(readable_kind)
        frames.append(
            df.where(present)
            .select(
                F.col(preset.CASE_COL).alias("case_id"),
                F.inline(items),
                *attrs,
                in_cohort.alias("_cohort"),
            )
            .where(F.col("time_text").isNotNull())
            .select(
                "case_id",
                "event_name",
                "event_timestamp",
                *preset.CASE_ATTRIBUTES,
                F.lit(table).alias("table_name"),
                "column_name",
                "time_text",
                kind.alias("kind"),
            )
            .where(F.col("kind").isNotNull())
        )
    return union_events(frames)


def unreadable_times(sources: dict[str, DataFrame]) -> DataFrame:
    """Quarantine: distinct source rows whose time text is present but unreadable.

    Columns: table_name, column_name, case_id, time_text.
    """
    frames = []
    for table, time_col, _ in preset.EVENT_SOURCES:
        t = F.col(time_col)
        frames.append(
            sources[table]
            .where(t.isNotNull() & parse_event_time(t).isNull())
            .select(
                F.lit(table).alias("table_name"),
                F.lit(time_col).alias("column_name"),
                F.col(preset.CASE_COL).alias("case_id"),
                t.alias("time_text"),
            )
        )
    return union_events(frames)
