"""Jobs and reports exposed as functions of a SparkSession and an input directory.

The directory contains ``<name>.parquet`` for each table in ``schemas.INPUT_TABLES``. Queries that
write output use a new directory under ``spark.checkpoint.dir``. To choose the output path, call
the job in ``plans`` or ``streaming`` directly, or use the CLI.

Each module has a companion ``..._sql`` module with DuckDB reference queries, which the tests
compare results against.
"""
