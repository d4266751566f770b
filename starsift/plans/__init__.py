"""Predefined queries over a data directory containing the tables in ``starsift.schemas.TABLES``.

Each sub-package has a ``queries`` module of ``(spark, data_dir) -> DataFrame`` functions. Queries that run a
job write its output to a scratch directory. Where a query can be expressed in SQL, an adjacent
``<query>.sql`` file holds the DuckDB equivalent, and the tests check that both return the same result.
"""
