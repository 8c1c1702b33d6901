"""Job entry points. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write output accept ``output_dir``. Rerunning with the same directory overwrites or resumes from
the existing output. If it is omitted, the job uses a new directory under ``spark.checkpoint.dir``.
"""
