"""Streaming jobs that incrementally update stored tables. Each is called as ``job(spark, data_dir)``.

A call processes all available data and returns the table. Calling it again with the same ``store_dir``,
on a schedule or after a stop, resumes from its checkpoint. Results don't depend on arrival order or on
micro-batch boundaries, and late rows are never dropped: there is no watermark, and all state is kept in
stored tables or in Spark's state store.
"""
