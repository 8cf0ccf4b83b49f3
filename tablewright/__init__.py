"""tablewright: PySpark building blocks and ready-made analyses for cleaning and
exploring tabular data at scale.

Subpackages:

* ``functions`` -- Column-to-Column expressions (blank tests, rounding, text
  parsing, address splitting, recoding).
* ``operators`` -- DataFrame-to-DataFrame operators (latest version per key,
  first row per key, numbering within a key, group fill, running sums,
  profiling, histograms, vocabulary matching, connected components).
* ``sources`` -- reading the input tables and exports, writing result
  tables, resumable multi-report runs and numbered-snapshot tables.
* ``plans`` -- the analyses over epidemic series, property sales and job
  postings (including a case forecast and a salary model), each a function
  of DataFrames plus a ``(spark, tables_dir)`` runner.
* ``streaming`` -- micro-batch logs, file streams and the streaming
  dedupe, upsert, running-total and daily-total jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
