"""Named jobs. Each takes ``(spark, data_dir)`` plus optional parameters,
reads its input tables from ``data_dir`` and returns a DataFrame."""
