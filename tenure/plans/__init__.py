"""Ready-to-run jobs that read their input tables from a data directory and return a DataFrame.

Every job is called as `job(spark, data_dir, **options)`. Jobs that write accept a `store_dir`,
which defaults to a new store in the cluster's shared directory. `data_dir` is never modified.
Each file in `sql/` is a DuckDB query defining the expected output of the job with the same name.
"""
