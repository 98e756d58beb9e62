"""Named queries: functions that take a SparkSession and an input directory and return a DataFrame.

Each query runs end to end from the raw tables and writes only to scratch storage. To persist
tables and models, run the same steps from `criticlens.jobs` against your own warehouse.
"""
