"""The named jobs.  Each is a function of ``(spark, data_dir)`` that reads
the workload's tables from ``data_dir`` and returns its result DataFrame."""
