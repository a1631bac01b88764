"""Operators: DataFrame-to-DataFrame steps that Catalyst plans as one job."""
