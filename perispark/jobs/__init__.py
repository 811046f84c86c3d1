"""Ready-to-run jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds one Parquet dataset per table (``exports.parquet``,
``images.parquet``, ...).  Jobs are lazy: they return the plan, and the caller
decides whether to collect, write or explain it.
"""
