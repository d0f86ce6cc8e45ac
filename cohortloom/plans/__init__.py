"""Batch jobs, organized by subject area.

Functions in each area take and return DataFrames, and those named ``deliver_*`` also write output. The
area's ``queries`` module runs them on a directory of study tables, as ``query(spark, data_dir)``; these
queries write only to scratch space. The ``.sql`` files contain equivalent queries for validation.
"""
