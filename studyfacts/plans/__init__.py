"""Batch jobs. Each is called as ``job(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` holds the input tables. Jobs that write tables also take ``store_dir``: pass the same directory
again to resume from its tables, or omit it to create a new store under ``spark.checkpoint.dir``.
A store that contains a raw table can itself be used as ``data_dir``, which allows jobs to be chained.
Jobs that call a model take ``model``, which defaults to a stub that incurs no cost.
"""
