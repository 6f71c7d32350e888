"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the tables it needs from the folder and returns a DataFrame."""
