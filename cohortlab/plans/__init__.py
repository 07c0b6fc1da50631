"""Named jobs. Each takes ``(spark, data_dir)``, reads its tables from ``data_dir`` and returns a DataFrame."""
