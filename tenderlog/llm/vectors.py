"""Embeddings as whole numbers, so that sums and distances are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components must stay below this after scaling: squared distances then fit in 64 bits.
LIMIT = 1 << 24


def whole_vectors(vectors: DataFrame, scale: int, size: int, *columns: Column | str) -> DataFrame:
    """``columns`` and ``cells``, each component x of ``embedding`` as floor(scale * x).

    Vectors take no part if they are null, hold null or non-finite components,
    have another number of components than ``size``, or reach ``LIMIT``.
    """
    scaled = lambda x: x.cast("double") * scale
    # NaN compares greater than any number, and null gives null.
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: F.abs(scaled(x)) < LIMIT)
    cells = F.transform("embedding", lambda x: F.floor(scaled(x)).cast("int")).alias("cells")
    return vectors.where(F.coalesce(usable, F.lit(False))).select(*columns, cells)


def matrix(cells: pa.Array, size: int) -> np.ndarray:
    """An Arrow column of equally long lists as rows of 64-bit integers."""
    return cells.flatten().to_numpy().reshape(-1, size).astype(np.int64)
