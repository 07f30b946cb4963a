"""Jobs and reports built from sources, features, models and sinks.

Each module has two kinds of entry point. Jobs take an input and a target table and are called by a scheduler.
Queries take ``(spark, data_dir)``, run the same code with default settings on a directory of Parquet tables and
return the result; any writes go to a new scratch database. The matching ``*_sql`` module provides an independent
DuckDB SQL reference implementation that the tests compare against.
"""
