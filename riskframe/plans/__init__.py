"""Batch jobs.

Every job takes ``(spark, data_dir)``, reads its tables from that directory and returns a DataFrame.
Jobs that write also take an ``output_dir``, where they overwrite their own tables and leave everything
else untouched. If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB SQL reference queries for the corresponding jobs; the tests compare their results.
"""
