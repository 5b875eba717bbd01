"""hirelake: hiring-data loading, validation, reporting, backup and restore on Apache Spark.

Every public operator takes and returns DataFrames; the few writers take explicit paths.
"""

__version__ = "0.1.0"
