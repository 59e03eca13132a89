"""Named analyses over a folder of landed tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing
is collected.  ``tables_dir`` holds one Parquet file per table.
"""
