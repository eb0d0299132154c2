"""Ready-to-run jobs over a folder of feed tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``view_logs.parquet``, ``app_categories.parquet``, ...), and returns a
DataFrame.  Jobs that write tables put them under the session's shared
checkpoint folder.
"""
