"""Main texts of web pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tenderlog.llm.page_tree import main_text


def extract_text(pages: DataFrame, into: str = "text") -> DataFrame:
    """Add the main text of each page, taken from the column ``html``.

    See :func:`~tenderlog.llm.page_tree.main_text`. Null and empty pages give an
    empty text. Repeated rows are treated alike; an existing column ``into`` is
    replaced, all others are kept.
    """
    pages = pages.drop(into)
    names = pages.columns
    at = [c.lower() for c in names].index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, into])

    return pages.mapInArrow(run, T.StructType([*pages.schema, T.StructField(into, T.StringType())]))
