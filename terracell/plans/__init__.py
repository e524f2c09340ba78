"""End-to-end jobs. Each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the landed tables as ``<name>.parquet``. Jobs that write tables put
them under the session's shared work folder (``spark.checkpoint.dir``).
"""
