"""Spark jobs, grouped by domain.

Each job is called as ``job(spark, data_dir, output_dir=None, **options)`` and returns a DataFrame. It reads
raw tables from ``data_dir``, writes its results to ``output_dir``, and reuses upstream job outputs found there.
Missing upstream outputs are recomputed from the raw tables. The underlying transformations are plain
DataFrame functions defined in the same modules.
"""
