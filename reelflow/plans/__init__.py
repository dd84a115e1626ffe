"""Jobs: each function takes ``(spark, base_dir)`` (the folder holding the
service's Parquet tables, plus optional parameters), reads the tables with
their declared schemas, runs the operators and returns the result DataFrame.
Jobs that publish tables write them below ``spark.checkpoint.dir``."""
