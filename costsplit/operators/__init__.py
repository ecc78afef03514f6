"""Operators: DataFrame-to-DataFrame steps of the allocation, its reports and checks."""
