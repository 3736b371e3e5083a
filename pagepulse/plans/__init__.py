"""Batch jobs, grouped by purpose.

Each job consists of a DataFrame transformation and a ``(spark, data_dir)`` entry point that runs it
on the tables in a data directory. Where a job can be expressed in SQL, a ``.sql`` file next to the
code provides a reference query, and the tests check the job's output against it.
"""
