"""End-to-end jobs and one ``(spark, tables_dir)`` function per query.

Each function reads the platform's tables from ``tables_dir`` (a folder of
``<name>.parquet`` files), runs the operators, and returns a DataFrame.
"""
