"""End-to-end jobs. Each takes a SparkSession and the folder holding the
tables (``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that
write tables put them in a new folder under the session's shared work root.
"""
