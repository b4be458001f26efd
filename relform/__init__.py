"""relform: turn wide, denormalized tables into clean relational ones with Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``relform.sources``    read delivered tables and raw CSV deliveries.
* ``relform.functions``  column expressions (list splitting, Unicode stripping,
  strict date parsing, SQL literal rendering, SQL-safe names).
* ``relform.operators``  table operators (catalogs with gap-free ids, first row
  per key, unpivot, line consolidation, key and type checks, exports).
* ``relform.plans``      the three normalization jobs (media, sales, clinical)
  and the reports and models built on their tables.
* ``relform.streaming``  incremental versions of the jobs on Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
