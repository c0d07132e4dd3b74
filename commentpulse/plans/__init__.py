"""Whole jobs: read the landed tables, run the operators, write the stores.

Every job is a function ``job(spark, tables_dir, ...) -> DataFrame``.  Jobs
that write (results, rejects, models, side tables) put their output below the
session's shared work folder (``spark.checkpoint.dir``), in a folder named
after the input, and return the stored table read back.
"""
