"""Whole jobs over the profiler's tables.

Every public function here takes a SparkSession and the folder holding the
tables (``<base>/<table>.parquet``) and returns the job's result as a
DataFrame; jobs with side effects (reports, tables) also take the folders to
write to.
"""
