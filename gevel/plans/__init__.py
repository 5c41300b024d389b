"""Batch jobs and reports.

Each module exposes its logic as DataFrame transformations, and as named queries with the signature
``(spark, data_dir)`` that run the same logic on a directory of input tables.
"""
