"""Data quality reports on orders: duplicates, missing values, leakage, unit errors, drift and inconsistent counts."""
