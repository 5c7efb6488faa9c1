"""Runnable jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of ``<table>.parquet`` inputs. Jobs that store tables write
them below a fresh run folder in the shared work root (``spark.checkpoint.dir``) and
return what they read back.
"""
