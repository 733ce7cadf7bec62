"""Batch jobs, organized by domain.

Each module contains DataFrame transformations, which implement the logic, and entry points of the
form ``job(spark, data_dir, **options)``, which read the tables, apply the transformations and write the results.
"""
