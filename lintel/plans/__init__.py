"""Batch jobs, grouped by business domain.

Each job has an entry point that takes a SparkSession and the source table directory, and returns its main
result. Jobs that write tables also take a ``target`` directory.
"""
