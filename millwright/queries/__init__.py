"""Predefined queries over a folder of the plant's standard tables.

Each query takes a SparkSession and the folder path, and returns a DataFrame. Intermediate output is written to a new
location under the shared checkpoint folder. The ``*_sql`` modules define equivalent queries in DuckDB SQL.
"""
