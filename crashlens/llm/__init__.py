"""Text-corpus operators: deduplication, similarity joins, scoring, mixing,
tokenising, nearest neighbours and web archives, each a Spark job over whole
tables.

Each module has the operator itself, which takes DataFrames and column names,
and a function of ``(spark, tables_dir)`` that runs it over a landed table.
"""
