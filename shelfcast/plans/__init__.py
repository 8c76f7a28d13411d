"""Batch jobs.

Each job is a function that takes a Spark session and a data directory and returns a DataFrame. Jobs
whose second parameter is named ``source`` also accept a ``Database`` instead of a directory. Jobs
that persist output write to ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
