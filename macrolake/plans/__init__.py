"""End-to-end jobs.  Each public job takes ``(spark, root)`` where ``root`` is a folder
holding the landing tables as ``NAME.parquet``, and returns a DataFrame."""
