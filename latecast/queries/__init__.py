"""Predefined queries. Each takes a SparkSession and the source table folder and returns a DataFrame.

Queries that persist tables, fitted encoders or a model accept an ``output`` folder. If it is omitted, they write
to a scratch folder that lasts until the application ends. The ``*_sql`` modules contain equivalent DuckDB SQL,
which the tests use as a reference to validate the query results.
"""
