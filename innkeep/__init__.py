"""innkeep: Spark jobs for a hotel, service-desk and analytics shop.

The package is organised the way the jobs are built:

* ``sources``   - declared schemas and readers/writers for Parquet, CSV, Excel and JDBC.
* ``functions`` - ``Column -> Column`` helpers (date spellings, currency, range labels, JSON).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (latest row per key, null census,
  ordered per-key sequences, connected components, keyed merges, range partitioning).
* ``plans``     - the batch jobs; each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
