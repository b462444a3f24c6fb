"""Ready-to-run jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  Batch jobs
return a lazy DataFrame; streaming jobs drain their input into a sink under the
session's checkpoint folder and return what the sink holds.
"""
