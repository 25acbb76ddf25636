"""Batch jobs. Each reads from `data_dir`, runs its analytics and returns a DataFrame.

Jobs that persist output take an `out_dir` and write only to job-specific paths within it.
If it is omitted, they write to a new directory under `spark.checkpoint.dir`.
"""
