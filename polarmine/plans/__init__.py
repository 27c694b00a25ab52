"""End-to-end jobs over a folder of domain tables.

Each public job takes ``(spark, folder)`` and returns a DataFrame; jobs that
must leave tables behind write them under a fresh folder of the session's
shared work folder (``spark.checkpoint.dir``).
"""
