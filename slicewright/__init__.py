"""slicewright: metadata-driven, re-runnable batch publishing on Apache Spark.

From control tables that describe received files, their configurations and
replication rules, slicewright works out what is still to be loaded, publishes
each table to its target by full refresh, batch replacement or batch
replacement with purging of soft-deleted rows, and records one verdict per file
in an ingest ledger.  Every step is a DataFrame plan; only the small list of
distinct tables to load ever reaches the Spark driver.

Packages:

* ``sources``   - declared schemas, table folders, file tables, JDBC reads.
* ``functions`` - column expressions (flags, names, text clean-up).
* ``operators`` - planning, publishing, auditing and reporting operators.
* ``plans``     - end-to-end jobs: load outcomes, batch runs, backfills.
* ``streaming`` - Structured Streaming versions of planning and auditing.
"""

__version__ = "0.1.0"
