"""Batch jobs and reports, grouped by domain.

Each module defines DataFrame transformations, followed by the entry points that run them
against a data directory. Entry points take ``(spark, data_dir)``; those that write tables also
take ``output``.
"""
