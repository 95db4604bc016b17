"""Whole jobs, each a function ``job(spark, root) -> DataFrame``.

* ``marts``    - the five marts over the relational tables.
* ``reports``  - analytical queries and dashboard report tables.
* ``exports``  - export cleaning, latest values, summaries and model features.
* ``classify`` - rule classification and fetch-health summaries.
* ``pages``    - link discovery, page text, fields, skills and posting records.
* ``load``     - audits, deletes, snapshots, merges and published mart views.
* ``models``   - the employment-type classifier study on MLlib.

``root`` is the folder holding the tables as ``<name>.parquet``.  Jobs that
write put their output under the session's ``spark.checkpoint.dir``.
"""
