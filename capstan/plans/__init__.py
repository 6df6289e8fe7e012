"""Jobs over a data folder: each takes (spark, data_dir) and returns its result DataFrame.

A data folder holds the input tables as `<name>.parquet`: raw_postings, staged_postings,
posting_history and landed_pages. Jobs that publish tables write them below the shared
folder named by `spark.checkpoint.dir` and return what they read back.
"""
