"""tessera: data preparation and analytics jobs on Apache Spark.

The package is organised by role:

- ``sources``   reading and writing tables, files, JSON payloads and audit logs
- ``functions`` column expressions (text, numbers, dates, arrays, country names)
- ``operators`` DataFrame-to-DataFrame building blocks (aggregates, quantiles,
                features, set operations, windows, ledgers, user functions)
- ``plans``     the named jobs that read a folder of Parquet tables and return
                a result DataFrame
- ``streaming`` the incremental versions of those jobs on Structured Streaming
"""

__version__ = "0.1.0"
