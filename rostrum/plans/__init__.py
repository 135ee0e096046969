"""Named jobs.

Every job takes a SparkSession and an input location, and returns a DataFrame. Jobs that also write
reports or persist state take an ``output`` folder. A job module's companion ``_sql`` module defines the
exact expected results as DuckDB reference queries; the tests compare the two.
"""
