"""Whole jobs and named reports over a folder of Parquet tables.

Every function here takes ``(spark, data_dir)``: it reads the tables it
needs from ``data_dir`` (``<data_dir>/<table>.parquet``), runs the job and
returns the result as a DataFrame.  Jobs that write tables put them in a
fresh folder under the session's shared work root.
"""
