"""castfold: turn raw podcast-review tables into an analysis-ready star schema on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions grouped by role:

* ``castfold.functions``  column expressions (text cleaning, timestamp parsing, JSON fields)
* ``castfold.operators``  row-level and relational operators (dense keys, checks, joins, lookups)
* ``castfold.sources``    readers and writers (delimited files, JSON documents, SQLite, tables)
* ``castfold.plans``      composite jobs (cleaning, star-schema builds, reports, full refresh)
* ``castfold.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
