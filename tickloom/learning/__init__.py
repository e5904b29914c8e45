"""Machine learning models trained across all symbols.

Training runs as a series of Spark aggregations. A fitted model is stored as a small table and
applied as a column expression, so scoring new days is as fast as a scan.
"""
