"""Prepare, explore and segment tabular data on Apache Spark.

``functions``  column expressions
``operators``  general DataFrame operators and fitted models
``sources``    readers, writers and the extract cache
``plans``      batch jobs over the housing, customer, survey and flower tables
``streaming``  streaming jobs that update the same results incrementally
"""

__version__ = "0.1.0"
