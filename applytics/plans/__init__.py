"""Batch jobs and reports.

Each job takes ``(spark, data_dir)``, reads its input tables from ``data_dir`` and returns its result.
Jobs that write output also take ``out_dir``, which defaults to a new directory in the shared scratch space.
"""
