"""Named jobs and analyses.

Each public job takes ``(spark, base_dir)`` -- ``base_dir`` holds one Parquet
dataset per input table -- and returns a lazy DataFrame.  Where a job's
result can be stated in plain SQL, the module carries that statement as a
constant (``*_SQL``) over the same table names; the tests compare both.
"""
