"""Batch jobs, with one package per domain.

A job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write datasets also take an
`output_dir` and return rows read back from their output. Each job is accompanied by a
source-agnostic DataFrame transformation that implements its logic, and a `.sql` file with the
equivalent query.
"""
