"""Runnable jobs and queries.

Each is a function ``(spark, data_dir, *, options) -> DataFrame`` that reads the input tables and
applies operators. Those with an ``output`` option also write tables into that folder. Companion
``_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""
