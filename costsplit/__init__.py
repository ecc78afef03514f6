"""Chargeback of shared SQL warehouses on Apache Spark.

Splits each warehouse's daily bill among the users who ran statements on it,
by weighted query metrics, and builds department reports, budget comparisons
and alerts from the result. Everything is expressed with DataFrames so that
Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
