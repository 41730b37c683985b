"""strata: layered ingestion of spreadsheet deliveries on Apache Spark.

Records arrive as text, are validated by declarative rules (rejects keep
their reasons), land append-only in a raw layer, are typed and reduced to
the latest version per key in a stage layer with one readable version per
delivery, and are joined into an analytics mart that is reported on and
audited by data-quality checks.

Sub-packages:

* ``strata.functions`` - column expressions (text cleaning, parsing, ages).
* ``strata.operators`` - generic DataFrame operators (validation, dedup,
  upsert, defaults, quality checks, profiles).
* ``strata.sources``   - readers and writers (sheet tables, workbooks,
  raw / versioned stage / mart layers, catalog).
* ``strata.plans``     - the customer and address domain and its jobs.
* ``strata.streaming`` - Structured Streaming variants of the jobs.
"""

__version__ = "0.1.0"
