"""shelfwise: retail purchase and stock analytics on Spark.

Every analysis is a lazy function from DataFrames to a DataFrame, so Catalyst
plans the whole job: filters and column pruning reach the Parquet scan, counts
aggregate partially before the shuffle, and top-k steps never sort a full table.
"""

__version__ = "0.1.0"
