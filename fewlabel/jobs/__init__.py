"""Ready-to-run jobs over a folder of tables.

Each job takes a Spark session and the folder holding the input tables (one
Parquet dataset per table, e.g. ``<folder>/crop_samples.parquet``) and
returns a DataFrame. Jobs that write data put it in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they read back.
"""
