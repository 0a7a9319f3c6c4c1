"""Functions that transform feed DataFrames into report tables."""
