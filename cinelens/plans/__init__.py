"""Runnable queries: each takes a Spark session and the folder holding the tables.

Tables are read by name (``<folder>/<table>.parquet``) with explicit
schemas; every function returns a lazy DataFrame, or runs a job that
writes its outputs and returns what it wrote.
"""
