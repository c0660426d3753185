"""Runnable jobs, organized into one subpackage per domain.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables
also take an output directory, which defaults to a new one on shared storage. The SQL files next to
each `jobs.py` are independent reference implementations used by the tests.
"""
