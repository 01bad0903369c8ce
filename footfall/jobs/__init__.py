"""Report and extract jobs, organized by business area.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that maintain a table also take
a `Run` and return the stored table. The ``.sql`` file named after each job is a reference
implementation in plain SQL, and the tests check that both produce the same result.
"""
