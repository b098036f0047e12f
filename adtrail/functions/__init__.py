"""Column expressions: parsing, keys, geography and reply extraction.

Everything here builds a pyspark Column from built-in functions, so it runs
inside whole-stage code generation with no Python per row.
"""
