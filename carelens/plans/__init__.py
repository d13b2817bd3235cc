"""Named jobs.  Each takes ``(spark, data_dir)`` -- a folder holding one
Parquet dataset per delivered table -- plus keyword options, reads the
tables it needs and returns the job's result as a DataFrame."""
