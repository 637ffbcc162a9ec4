"""Job entry points. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Jobs that write files also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide reference SQL implementations for the tests.
"""
