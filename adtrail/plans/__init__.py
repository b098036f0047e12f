"""The named jobs: each reads the tables of a data folder and returns its result.

Every job is a function of (spark, data_dir, ...). Jobs that must deliver
their result somewhere (a JSON file, a database table, a snapshot) do so
and return the result as a DataFrame as well.
"""
