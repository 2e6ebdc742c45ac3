"""Shared storage for intermediate results.

Jobs cut long lineages by writing tables to the shared folder that the
cluster names in ``spark.checkpoint.dir``, so that a lost executor only
recomputes from the last written table.  On a local session with no folder
configured, a fresh private folder is made and registered once.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions when unset."""
    path = spark.conf.get(_CONF_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; a cluster job needs a shared folder for intermediate tables"
        )
    path = tempfile.mkdtemp(prefix="tenderlog-")
    spark.sparkContext.setCheckpointDir(path)
    try:
        spark.conf.set(_CONF_KEY, path)
    except Exception:
        # Some sessions refuse runtime changes to core settings; the context's
        # checkpoint folder, read above through getCheckpointDir, still holds it.
        pass
    return path.rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """Store a small table before a join, in the shared folder.

    Adaptive execution splits a hot key only if both sides of a join are plain
    shuffles, which an aggregate or a window by the same key is not. The table is
    worked out once and stored in compressed columns.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/cuts/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """Identify an input folder by its path and its files' names, sizes and times.

    Listed through Hadoop's FileSystem API, so it works on any storage Spark
    reads.  The library version is part of the key, so results stored by
    another version (possibly in another layout) are never reused.
    """
    from tenderlog import __version__

    h = hashlib.sha1(f"{__version__}:{tables_dir}".encode())
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        entries = sorted(
            (st.getPath().getName(), st.getLen(), st.getModificationTime()) for st in fs.listStatus(path)
        )
        for name, size, mtime in entries:
            h.update(f"{name}:{size}:{mtime}".encode())
    return h.hexdigest()[:16]


_RUN_KEY = "spark.tenderlog.run"


def run_id(spark: SparkSession) -> str:
    """An id for this run (one per session), so stored tables never replace another run's files."""
    rid = spark.conf.get(_RUN_KEY, None)
    if not rid:
        rid = hashlib.sha1(os.urandom(16)).hexdigest()[:12]
        spark.conf.set(_RUN_KEY, rid)
    return rid


#: The newest copy of each table that this process has written.
_newest: dict[str, str] = {}


def _table(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{shared_dir(spark)}/runs/{run_id(spark)}/{_fingerprint(spark, tables_dir)}/{name}"


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the newest copy of a table lies that this run derived from ``tables_dir``."""
    table = _table(spark, tables_dir, name)
    return _newest.get(table, table)


def new_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """An unused place for another copy of a table, from now on the newest.

    Earlier copies stay, since results that were returned before may still read them.
    """
    table = _table(spark, tables_dir, name)
    _newest[table] = f"{table}/{uuid.uuid4().hex}"
    return _newest[table]


def save(df: DataFrame, tables_dir: str, name: str, *by: str) -> DataFrame:
    """Write another copy of a table, in folders of the columns ``by``, and read it back."""
    spark = df.sparkSession
    path = new_path(spark, tables_dir, name)
    df.write.partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def stream_state_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A stable place for a streaming job's checkpoint and outputs over ``tables_dir``.

    Keyed by the library version and the input path only (not its files,
    which grow as records arrive), so a restarted job finds its progress.
    """
    from tenderlog import __version__

    key = hashlib.sha1(f"{__version__}:{tables_dir}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/streams/{key}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    return exists(spark, f"{path}/_SUCCESS")
