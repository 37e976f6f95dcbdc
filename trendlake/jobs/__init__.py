"""Table-level entry points.

Each function takes ``(spark, tables_dir)``, reads the raw tables it needs from
``tables_dir`` and returns the result as a DataFrame. Functions whose job
publishes tables write them under a fresh run folder below
``spark.checkpoint.dir`` (or ``out_dir`` when given) and return what they wrote,
read back, so downstream work starts from durable data rather than a long lineage.
"""
