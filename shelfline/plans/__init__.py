"""Batch jobs, grouped by topic.

A job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that write output
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A
``.sql`` file of the same name, if present, is an independent reference query for the tests.
"""
