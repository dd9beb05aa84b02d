"""Extract typed, queryable eligibility facts from the free text of medical studies with Apache Spark.

``functions``   Spark SQL expression builders: JSON fields, label cells, percentages.
``operators``   DataFrame-to-DataFrame transformations.
``sources``     Input tables, NDJSON batches, CSV sheets and persisted tables.
``plans``       Batch jobs, each called as ``job(spark, data_dir)``.
``streaming``   Jobs that incrementally update persisted tables as rows arrive.
"""

__version__ = "0.3.0"
