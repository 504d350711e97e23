"""Predefined pipelines over a directory of input tables, each a function taking ``(spark, data_dir)``.

A plan combines operators and jobs using the dates and keys in ``sample``. Plans that write output use
a new scratch directory. Each ``*_sql`` module reproduces the results of its sibling module in DuckDB SQL, as an
independent check.
"""
