"""Batch jobs.

Each job takes a SparkSession and a data directory, with options as keyword arguments, and returns
a DataFrame. Jobs that write data take an `output` directory and write only to their own
subdirectories of it. Without `output`, they use temporary storage that lasts until the application
exits.

Each `<topic>_sql` module contains reference DuckDB queries for the jobs in `<topic>`, over the same
tables. The tests compare each job's result against its reference query.
"""
