"""DataFrame-to-DataFrame operators built from Spark's built-in expressions.

Operators never collect, cache or create a session; they return lazy DataFrames so that Catalyst
can prune columns, push filters into the scans and plan the shuffles of the whole job at once.
"""
