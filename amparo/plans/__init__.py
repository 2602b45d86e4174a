"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that reads its tables, publishes its outputs and
returns its result. Shared steps are defined alongside the jobs as DataFrame transformations.
A domain's ``sql`` module, if present, holds the DuckDB reference queries used by the tests.
"""
