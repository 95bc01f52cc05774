"""Named jobs.  Each takes ``(spark, base_dir, **parameters)``, reads the catalogue tables stored as
Parquet under ``base_dir`` and returns a DataFrame; jobs whose purpose is to store a table write it
under the session's shared checkpoint folder and return the stored copy."""
