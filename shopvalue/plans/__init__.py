"""Named jobs over a folder of shop tables.

Each job is a function ``job(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (Parquet, one ``<table>.parquet`` per table),
applies the operators with the shop's parameters and returns the result lazily.
"""
