"""hirelake: recruitment-posting analytics on Spark.

Stored crawl pages become structured postings; postings are classified,
tagged with skills, loaded into audited relational tables and summarised
into demand and hiring marts; employment-type classifiers are trained and
evaluated with MLlib.

Layout:

* ``functions`` - column expressions and small per-row helpers (rules,
  white space, rounding, HTML text).
* ``sources``   - table schemas, readers, CSV exports, the shared work folder.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - whole jobs taking ``(spark, root)``, where ``root`` is the
  folder holding the tables as ``<name>.parquet``.
* ``streaming`` - Structured Streaming jobs over the fetch log.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
