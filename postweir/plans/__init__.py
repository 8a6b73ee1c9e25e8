"""Batch jobs.

Each module defines DataFrame transformations, followed by named jobs that take
``(spark, data_dir)`` and apply them to the tables in a directory. Where a job can be expressed in
SQL, ``sql/<job>.sql`` in its package has the equivalent query, and the tests compare the results.
"""
