"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``: the session and the folder that holds
one Parquet file per input table (``raw_orders.parquet``, ``shoppers.parquet``
and so on).  Jobs that publish tables write them below a fresh folder of the
session's checkpoint root and return what they read back.
"""
