"""tenderlog: a Spark-native engine that turns a public-procurement catalogue
into a process-mining event log, narrows it and reports on it.

Subpackages: ``functions`` (column expressions), ``sources`` (reading and
writing tables), ``operators`` (DataFrame transformations), ``plans`` (the
jobs, each taking ``(spark, tables_dir)``) and ``streaming`` (incremental
versions of the jobs).
"""

__version__ = "0.3.0"
