"""Jobs: each builds one model or report from a folder of raw tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw trip
tables and the zone lookup as ``<table>.parquet``, and returns a DataFrame.
Jobs that publish tables write them under a fresh folder in the session's
shared checkpoint location and return what they read back.
"""
