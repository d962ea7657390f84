"""Predefined queries over a folder of Parquet tables, each a function of `(spark, tables)`.

Queries are grouped by topic. Where a result can be expressed in SQL, a DuckDB statement of the same
name is stored next to the function as an independent check; `statements` loads these.

A query that wraps a job performs all of the job's writes in a scratch folder under
`spark.checkpoint.dir` and returns the written data. To keep the output, run the job itself from
`ticketloom.plans`, `ticketloom.streaming` or the command line.
"""
