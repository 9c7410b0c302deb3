"""Batch jobs over a bibliography.

Each job is a transformation from DataFrames to a DataFrame. Its `run_` entry point takes
`(spark, source)`, reads the input tables, applies the transformation and writes any output tables.
"""
