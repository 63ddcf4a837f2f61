"""linkrank: damped link ranking and link-graph reports on Spark DataFrames."""

__version__ = "0.1.0"
