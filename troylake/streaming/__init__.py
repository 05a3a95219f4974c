"""Structured Streaming jobs. Their output does not depend on arrival order, micro-batch boundaries or restarts.

Quotes can arrive days late and be redelivered at any time, so no job uses a watermark. Small state, such as one row
per currency or hour, is kept in Spark's state store. State that grows with quote volume is kept in partitioned
tables, and each micro-batch reads only the partitions it affects.
"""
