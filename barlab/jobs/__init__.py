"""Ready-to-run jobs.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``<folder>/<name>.parquet``) and returns a DataFrame. Jobs whose purpose is to
maintain a table also write it to the shared folder (see ``barlab.session``).
"""
