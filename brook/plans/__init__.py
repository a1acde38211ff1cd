"""End-to-end jobs over a folder of Parquet tables, each taking ``(spark, tables_dir)``."""
