"""Streaming versions of ingestion, labelling, alerting, scoring and monitoring.

Plant data can arrive weeks late, and late rows must still update earlier results. A watermark would drop
them, and Spark's state store would have to hold the full history. These jobs therefore keep their state in
tables: each micro-batch reads only the affected day partitions and writes only the changes.
"""
