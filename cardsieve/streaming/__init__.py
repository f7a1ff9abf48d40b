"""Structured Streaming jobs.

Results must not depend on late or duplicate delivery, so these jobs set no watermark. Each job keeps its
state either in a streaming aggregation or in its own output tables.
"""
