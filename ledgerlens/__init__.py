"""ledgerlens: sales, customer and market-price analytics as Spark jobs.

The package is organised by layer:

* ``sources``   - read the raw exports and feeds, clean and type them, write stored tables.
* ``functions`` - column expressions shared by many jobs (trimming, formatting, dates, JSON).
* ``operators`` - DataFrame -> DataFrame building blocks (filters, KPIs, windows, models).
* ``plans``     - whole jobs that take ``(spark, data_dir)``, read the tables and return a result.
* ``streaming`` - Structured Streaming versions of the incremental loads.

Every operator is lazy and declarative so Catalyst can push filters into the Parquet scan,
prune columns and share exchanges; Python runs on executors only where a grouped model fit
or an external call needs it.
"""

__version__ = "0.1.0"
