"""Predefined queries: functions of ``(spark, folder)`` that read the tables in a source directory.

Queries that run a batch job or a stream process all dates, write to their own temporary directory and return
the stored output. To persist the tables, call :mod:`doortally.jobs` or :mod:`doortally.streaming` with a target.
"""
