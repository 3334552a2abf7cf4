"""End-to-end jobs.  Each job is a function of (spark, data_dir) that reads the
service's tables from ``data_dir`` and returns its result as a DataFrame."""
