"""Named jobs over a source folder: each takes ``(spark, source_dir)`` and
returns a DataFrame.  The folder holds one ``<table>.parquet`` per table,
source tables (``t_*``) and target-side tables (``ovst``, ``doctor``) alike.
"""
