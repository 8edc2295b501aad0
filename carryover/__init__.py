"""carryover: incremental migration and reconciliation on Spark.

Given a source, a target and a date or id range, carryover finds the rows the
target lacks, reshapes them through declarative mappings (code lookups,
first-match and as-of joins, text and number cleaning, gapless surrogate
keys), appends them without touching existing rows, and reports what was
rejected and why.  Every step is a DataFrame transformation, so Catalyst
plans it and the work scales with the cluster.

Sub-packages:

* ``sources``   -- table providers (Parquet folders, catalog, JDBC), targets
                   that append, census, audit log and CSV export.
* ``functions`` -- ``Column`` expressions for cleaning and deriving values.
* ``operators`` -- DataFrame-to-DataFrame building blocks: ranges, key
                   reconciliation, joins, lookups, aggregates, numbering and
                   diagnosis.
* ``plans``     -- load jobs (compare, generic sync, mapped load, diagnose,
                   group migration) and the hospital table mappings.
* ``streaming`` -- Structured Streaming versions of the incremental sync.
* ``reports``   -- named reconciliation and data-quality queries over a
                   source folder.
"""

__version__ = "0.1.0"
