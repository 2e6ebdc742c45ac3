"""Case-level operators: case order, case selection and attribute filling.

Case order is ``event_timestamp``, then the activity rank, then the case
attributes ascending with nulls last.  It is defined once here and used by
every sort, window and ``min``/``max`` over structs, so results never depend
on row order.

Skew: one tender can hold a large share of all events (long works contracts
with many progress statements).  The operators here therefore never gather a
case's events into one window or one row.  Case-level facts come from
aggregates with map-side combine (``count``, ``min``/``max`` of an order
struct), and the attribute fill joins each event to the few notice versions of
its case, a join whose skewed side Spark's adaptive execution splits.  The
only window runs over one case's distinct notice versions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlog import preset
from tenderlog.workspace import cut

TIME = "event_timestamp"


def activity_rank(col: str | Column = "event_name", activities: list[str] | None = None) -> Column:
    """Position of the activity in the preset order; unknown names rank last."""
    names = activities or preset.ACTIVITY_ORDER
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(names) + 1))


def case_order(attributes: list[str] | None = None) -> list[Column]:
    """Sort expressions of case order (without the case id)."""
    attrs = preset.CASE_ATTRIBUTES if attributes is None else attributes
    return [
        F.col(TIME).asc(),
        activity_rank().asc(),
        F.col("event_name").asc(),
        *[F.col(a).asc_nulls_last() for a in attrs],
    ]


def log_order() -> list[Column]:
    """Sort expressions of a delivered log: case id as text, then case order."""
    return [F.col("case_id").asc(), *case_order()]


def order_struct(attributes: list[str] | None = None) -> Column:
    """A struct that compares like case order, for ``min``/``max``/``min_by``.

    Struct comparison puts nulls first, so each attribute is preceded by a
    null flag to obtain nulls last.
    """
    attrs = preset.CASE_ATTRIBUTES if attributes is None else attributes
    fields = [F.col(TIME).alias("t"), activity_rank().alias("r"), F.col("event_name").alias("n")]
    for i, a in enumerate(attrs):
        fields.append(F.col(a).isNull().alias(f"z{i}"))
        fields.append(F.col(a).alias(f"v{i}"))
    return F.struct(*fields)


def sort_log(log: DataFrame) -> DataFrame:
    """The log in delivered order (a global range-partitioned sort)."""
    return log.orderBy(*log_order())


def cases_starting_with(events: DataFrame, activity: str) -> DataFrame:
    """Cases whose first event in case order is ``activity``, with their number of events.

    Only times and counts are aggregated, before the shuffle and without sorting;
    a hot case costs one partial row per map task, not a skewed task.
    """
    name, rank, own = F.col("event_name"), activity_rank(), activity_rank(F.lit(activity))
    earlier = (rank < own) | ((rank == own) & (name < activity))
    least = lambda holds: F.min(F.when(holds, F.col(TIME)))
    found = events.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("case_len"),
        least(name == activity).alias("_own"),
        least(earlier).alias("_earlier"),
        least(~earlier & (name != activity)).alias("_later"),
    )
    before = F.coalesce(F.col("_earlier") <= F.col("_own"), F.lit(False)) | F.coalesce(F.col("_later") < F.col("_own"), F.lit(False))
    return found.where(F.col("_own").isNotNull() & ~before).select("case_id", "case_len")


def fill_notice_versions(notices: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Fill the attributes of each notice event and give the interval it governs.

    Per case, over its distinct notice versions only (few per tender, see
    :func:`notice_versions`): each attribute
    becomes the latest non-null value at or before the notice in case order,
    else the case's first non-null value.  ``next_time`` is the time of the
    next notice with a later time, so the notice that is last at its time
    governs every event in ``[event_timestamp, next_time)``.
    """
    attrs = preset.CASE_ATTRIBUTES if attributes is None else attributes
    w = Window.partitionBy("case_id").orderBy(*case_order(attrs))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = [
        F.coalesce(F.last(a, True).over(upto), F.first(a, True).over(whole)).alias(a) for a in attrs
    ]
    others = [c for c in notices.columns if c not in attrs]
    return notices.select(*others, *filled, F.lead(TIME).over(w).alias("next_time"))


def notice_versions(notices: DataFrame) -> DataFrame:
    """Distinct notice events per case and how many ``copies`` of each there are.

    Copies of a notice (rows that differ only in columns the log does not
    carry, such as the load time) collapse here, in an aggregate with
    map-side combine, so the fill window never sees them.
    """
    return notices.groupBy(*notices.columns).agg(F.count(F.lit(1)).cast("int").alias("copies"))


def governing_intervals(filled_notices: DataFrame) -> DataFrame:
    """Notices that are last at their time, with the interval they govern."""
    nxt = F.col("next_time")
    return filled_notices.where(nxt.isNull() | (nxt > F.col(TIME))).withColumnRenamed(
        TIME, "from_time"
    )


def attach_filled_attributes(
    events: DataFrame, intervals: DataFrame, attributes: list[str] | None = None
) -> DataFrame:
    """Give each non-notice event the filled attributes of its governing notice.

    An equi-join on the case plus a time range; every event of a kept case
    falls in exactly one interval because the case starts with a notice.
    """
    attrs = preset.CASE_ATTRIBUTES if attributes is None else attributes
    ev = events.drop(*attrs).alias("e")
    iv = intervals.alias("i")
    cond = (
        (F.col("e.case_id") == F.col("i.case_id"))
        & (F.col(f"e.{TIME}") >= F.col("i.from_time"))
        & (F.col("i.next_time").isNull() | (F.col(f"e.{TIME}") < F.col("i.next_time")))
    )
    carried = [c for c in intervals.columns if c not in ("case_id", "from_time", "next_time", "event_name")]
    return ev.join(iv, cond, "inner").select(
        *[F.col(f"e.{c}") for c in ev.columns],
        *[F.col(f"i.{c}") for c in carried],
    )


@dataclass
class EventLogParts:
    """The stages of the stage-one log, each a lazy DataFrame.

    kept_events: cohort events of cases that start with the start activity,
        before filling, with ``case_len``.
    filled: the same events with filled attributes, before the region exclusion.
    log: the final log.
    """

    kept_events: DataFrame
    filled: DataFrame
    log: DataFrame


def assemble_log(
    notice_events: DataFrame,
    other_events: DataFrame,
    start_activity: str = preset.START_ACTIVITY,
    excluded_regions: list[str] | None = None,
    region_col: str = "sezione_regionale",
) -> EventLogParts:
    """Cases that start with the start activity, counted, filled and filtered.

    ``notice_events`` are the events of notice rows that passed the cohort;
    ``other_events`` are all lifecycle events.  A case is kept when its first
    event in case order is ``start_activity``; having such an event implies
    cohort membership, so no separate cohort join is needed.
    """
    excluded = preset.EXCLUDED_REGIONS if excluded_regions is None else excluded_regions
    cols = ["case_id", "event_name", TIME]
    kept = cut(cases_starting_with(notice_events.select(*cols).unionByName(other_events.select(*cols)), start_activity))

    kept_notices = notice_events.join(kept, "case_id")
    kept_others = other_events.join(kept, "case_id")
    filled_versions = cut(fill_notice_versions(notice_versions(kept_notices)))
    intervals = governing_intervals(filled_versions).drop("copies")
    filled_notices = filled_versions.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    filled_others = attach_filled_attributes(other_events.drop("case_len"), intervals)

    out_cols = preset.LOG_COLUMNS
    filled = filled_notices.select(*out_cols).unionByName(filled_others.select(*out_cols))
    kept_events = kept_notices.select(*out_cols).unionByName(kept_others.select(*out_cols))
    rc = F.col(region_col)
    log = filled.where(rc.isNull() | ~rc.isin(excluded))
    return EventLogParts(kept_events=kept_events, filled=filled, log=log)


def case_bounds(log: DataFrame) -> DataFrame:
    """Earliest and latest event time per non-null case."""
    return (
        log.where(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(F.min(TIME).alias("start_time"), F.max(TIME).alias("end_time"))
    )


def case_endpoints(log: DataFrame) -> DataFrame:
    """First and last activity of each case in case order."""
    o = order_struct([])
    return (
        log.where(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(
            F.min(o).getField("n").alias("first_event"),
            F.max(o).getField("n").alias("last_event"),
        )
    )


def filter_endpoints(log: DataFrame, start: str, end: str) -> DataFrame:
    """Whole cases that start with ``start`` and end with ``end``."""
    ends = case_endpoints(log).where(
        (F.col("first_event") == start) & (F.col("last_event") == end)
    )
    return log.join(cut(ends.select("case_id")), "case_id", "left_semi")


def filter_by_case_ids(log: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Cases whose id equals a listed id exactly; repeated ids add nothing."""
    return log.join(ids.select(F.col(id_col).alias("case_id")), "case_id", "left_semi")


def first_event_values(log: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Per case, the first non-null value of each attribute in case order."""
    attrs = preset.CASE_ATTRIBUTES if attributes is None else attributes
    o = order_struct(attrs)
    aggs = [F.min(TIME).alias("first_event_timestamp")]
    for a in attrs:
        aggs.append(F.min_by(F.col(a), F.when(F.col(a).isNotNull(), o)).alias(a))
    return log.groupBy("case_id").agg(*aggs)


def _time_and_rank() -> Column:
    """A number that grows with the time (of the years 0 to 9999), then with the activity's rank."""
    t = F.col(TIME)
    seconds = F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    micros = seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return micros * (len(preset.ACTIVITY_ORDER) + 2) + activity_rank()


def first_row_values(
    log: DataFrame, cols: list[str], least: dict[str, Column] | None = None, greatest: dict[str, Column] | None = None
) -> DataFrame:
    """Per case, the values of ``cols`` on its first row in case order.

    ``least`` and ``greatest`` add the smallest and largest value that an
    expression has on any row of the case. The attributes of a case seldom
    change, so its rows are first reduced to one for each state of them, by
    numbers alone and without sorting; only these are compared as case order asks.
    """
    least, greatest = least or {}, greatest or {}
    states = ["case_id", *preset.CASE_ATTRIBUTES, *[c for c in cols if c not in (*preset.CASE_ATTRIBUTES, TIME)]]
    unranked = F.when(~F.col("event_name").isin(preset.ACTIVITY_ORDER), F.col("event_name"))
    extremes = [*[F.min(c).alias(c) for c in least], *[F.max(c).alias(c) for c in greatest]]
    rows = log.select(*states, TIME, _time_and_rank().alias("_at"), unranked.alias("_name"), *[v.alias(c) for c, v in (least | greatest).items()])
    found = rows.groupBy(*states, "_name").agg(F.min("_at").alias("_at"), F.min(TIME).alias(TIME), *extremes)
    ties = [x for a in preset.CASE_ATTRIBUTES for x in (F.col(a).isNull(), F.col(a))]
    order = F.struct("_at", "_name", *[x.alias(f"v{i}") for i, x in enumerate(ties)])
    first = F.min(F.struct(order.alias("o"), *cols))
    return found.groupBy("case_id").agg(first.alias("_f"), *extremes).select(
        "case_id", *[F.col("_f").getField(c).alias(c) for c in cols], *least, *greatest
    )
