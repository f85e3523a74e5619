"""streamland: landing message streams as analytics tables, on Spark.

Decodes JSON messages of a topic log against a declared record, lands them
as Parquet partitioned by event day, keeps a ledger of consumed offsets for
audit and recovery, and builds batch and job metric tables -- all as
DataFrame and Structured Streaming jobs.
"""
