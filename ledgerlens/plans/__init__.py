"""Whole jobs. Each takes ``(spark, data_dir, **parameters)``, reads the tables it needs from
``data_dir`` (``<name>.parquet``), runs on Spark and returns a DataFrame. Jobs that publish
tables write them below the session's storage root (see ``ledgerlens.config``).

Most jobs also carry equivalent SQL (``*_SQL`` constants) computing the same result over the
raw tables as views; the tests run it in DuckDB and compare.
"""
