"""Event logs as XES documents (IEEE 1849), the format that process-mining tools exchange.

Each document is one text file and valid alone. Every trace and event stands
on a line of its own, so Spark writes documents of any size without holding one
in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlog.workspace import shared_dir

#: Events that a document holds unless a single case has more.
EVENTS = 1_000_000
#: Kind of attribute and key of each log column but the case id; all others are strings under their own name.
KINDS = {"event_timestamp": "date", "importo_lotto": "float", "case_len": "int"}
KEYS = {"event_name": "concept:name", "event_timestamp": "time:timestamp"}
HEAD = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<log xes.version="1849-2016" xes.features="" xmlns="http://www.xes-standard.org/">\n'
    '<extension name="Concept" prefix="concept" uri="http://www.xes-standard.org/concept.xesext"/>\n'
    '<extension name="Time" prefix="time" uri="http://www.xes-standard.org/time.xesext"/>'
)
#: Markup, and white space that a parser would change inside an attribute.
ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\t", "&#9;"), ("\n", "&#10;"), ("\r", "&#13;")]
FORBIDDEN = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
#: Finds text with a character that may need one of these; most values have none.
SPECIAL = r"[^\x20!#-%'-;=?-\x{D7FF}]"


def _escaped(text: Column) -> Column:
    changed = F.regexp_replace(text, FORBIDDEN, "")
    for plain, escaped in ESCAPES:
        changed = F.replace(changed, F.lit(plain), F.lit(escaped))
    return F.when(text.rlike(SPECIAL), changed).otherwise(text)


def _attribute_value(event: Column, key: str) -> Column:
    """The text of an attribute of an event line, or null without it; quotes inside values are escaped."""
    text = F.regexp_extract(event, f' key="{key}" value="([^"]*)"', 1)
    changed = text
    for plain, escaped in reversed(ESCAPES):
        changed = F.replace(changed, F.lit(escaped), F.lit(plain))
    text = F.when(text.contains("&"), changed).otherwise(text)
    return F.when(event.contains(f' key="{key}" value="'), text)


def _attribute(kind: str, key: str, value: Column) -> Column:
    """One attribute element, or null for a null value."""
    return F.concat(F.lit(f'<{kind} key="{key}" value="'), _escaped(value), F.lit('"/>'))


def write_xes(log: DataFrame, path: str, events: int = EVENTS) -> None:
    """Write ``log``, with each row's place in its case in event_index, as XES documents to ``path``.

    Cases are spread by hash over as many documents as their events need; a case
    with more events than that has a document to itself. The text of the events is
    made before they are dealt out.
    """
    sizes = log.groupBy("case_id").agg(F.count("*").alias("_n"))
    number = max(1, -(-log.count() // events))
    hashed = F.xxhash64("case_id")
    own = F.concat(F.lit("case-"), F.hex(hashed))
    document = F.when(F.col("_n") > events, own).otherwise(F.concat(F.lit("part-"), F.pmod(hashed, F.lit(number))))
    text = {"event_timestamp": F.date_format("event_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")}
    columns = [c for c in log.columns if c not in ("case_id", "event_index")]
    attributes = [_attribute(KINDS.get(c, "string"), KEYS.get(c, c), text.get(c, F.col(c).cast("string"))) for c in columns]
    event = F.concat(F.lit("<event>"), F.concat_ws("", *attributes), F.lit("</event>"))
    of_case = ["document", F.lit(1).alias("part"), "case_id"]
    places = sizes.select("case_id", document.alias("document"))
    opening = F.concat(F.lit("<trace>"), _attribute("string", "concept:name", F.col("case_id")))
    frames = [
        log.join(places, "case_id").select(*of_case, F.col("event_index").cast("long").alias("at"), event.alias("value")),
        places.select(*of_case, F.lit(0).cast("long").alias("at"), opening.alias("value")),
        places.select(*of_case, F.lit(2**62).alias("at"), F.lit("</trace>").alias("value")),
    ]
    documents = places.select("document").union(log.sparkSession.createDataFrame([("part-0",)], "document string")).distinct()
    for part, line in ((0, HEAD), (2, "</log>")):
        frames.append(documents.selectExpr("document", f"{part} AS part", "'' AS case_id", "0L AS at").withColumn("value", F.lit(line)))
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionByName(frame)
    lines = lines.repartition("document").sortWithinPartitions("document", "part", "case_id", "at")
    lines.select("document", "value").write.partitionBy("document").text(path)


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The case of each event line and its place there, as far as its piece of a document tells.

    Lines come in order, as file, begin (of the piece), line and value. An event
    whose trace began in an earlier piece has no case and counts from the beginning
    of its own. Openings of traces have place 0 and no value.
    """
    case, opened, last = None, 0, None
    for batch in batches:
        file, begin, line = (batch.column(i).to_numpy() for i in range(3))
        value = batch.column(3)
        opens, event = (pc.starts_with(value, tag).to_numpy(False) for tag in ("<trace>", "<event>"))
        before = [np.append(x[0] if last is None else last[i], x[:-1]) for i, x in enumerate((file, begin))]
        new = opens | (file != before[0]) | (begin != before[1])
        new[0] |= last is None
        # What each line counts from: the latest beginning in this batch, or 0 for that of the batches before.
        at = np.maximum.accumulate(np.where(new, np.arange(1, len(new) + 1), 0))
        cases = np.array([case, *[None] * len(new)], object)
        cases[1 + np.flatnonzero(opens)] = [ElementTree.fromstring(f"{x}</trace>")[0].get("value") for x in value.filter(pa.array(opens)).to_pylist()]
        counted = np.append(opened, np.where(opens, line, line - 1))
        found = [*batch.columns[:3], pa.array(cases[at], pa.string()), pa.array(line - counted[at]), pc.if_else(pa.array(event), value, None)]
        yield pa.RecordBatch.from_arrays(found, ["file", "begin", "line", "case_id", "place", "value"]).filter(pa.array(opens | event))
        case, opened, last = cases[at[-1]], counted[at[-1]], (file[-1], begin[-1])


def read_xes(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Events of the documents of :func:`write_xes`: case_id, event_index (from 1) and ``columns``, given with their types.

    Documents are read in pieces, so that many tasks share a large trace. The events
    are stored in the shared folder; those at the beginning of a piece then take
    over the case that the pieces before it left open.
    """
    name = F.col("_metadata.file_path")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64(name).alias("file"), F.col("_metadata.file_block_start").alias("begin"), F.monotonically_increasing_id().alias("line"), "value"
    )
    traced = lines.mapInArrow(_traced, "file long, begin long, line long, case_id string, place long, value string")
    found = []
    for column, kind in columns.items():
        text = _attribute_value(F.col("value"), KEYS.get(column, column))
        found.append((F.substring(text, 1, 26) if KINDS.get(column) == "date" else text).cast(kind).alias(column))
    place = ["file", "begin", "line", "case_id", "place"]
    stored = f"{shared_dir(spark)}/xes/{uuid.uuid4().hex}"
    traced.select(*place, *found).write.parquet(stored)
    events = spark.read.parquet(stored)

    # One row for each piece: its last case, if any began there, and how far that one has come.
    ends = events.groupBy("file", "begin").agg(F.max_by(F.struct("case_id", "place"), "line").alias("end")).select("file", "begin", "end.*")
    pieces = Window.partitionBy("file").orderBy("begin")
    earlier = pieces.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_before", F.coalesce(F.sum("place").over(earlier), F.lit(0)))
    since = F.coalesce(F.max(F.when(F.col("case_id").isNotNull(), F.col("_before"))).over(earlier), F.lit(0))
    ends = ends.select("file", "begin", F.last("case_id", True).over(earlier).alias("_case"), (F.col("_before") - since).alias("_places"))
    index = F.when(F.col("case_id").isNull(), F.col("place") + F.col("_places")).otherwise(F.col("place"))
    return events.where("place > 0").join(F.broadcast(ends), ["file", "begin"]).select(
        F.coalesce("case_id", "_case").alias("case_id"), index.alias("event_index"), *columns
    )
