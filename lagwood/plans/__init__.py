"""Spark jobs. Each takes a session and a data directory, and returns its main result.

Jobs that also write output take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with single-node
reference SQL, which the tests compare the job results against.
"""
