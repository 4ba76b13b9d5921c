"""Batch jobs. Each takes a SparkSession and an input directory, and returns its main result.

Additional outputs, such as training sets, reports and fitted models, are written to ``out_dir``.
If it is omitted, the job creates a directory under ``spark.checkpoint.dir`` and logs the path.
Jobs expressible in SQL have an equivalent DuckDB query in the adjacent ``sql`` directory.
"""
