"""applause: live audience-reaction analytics on Spark.

Batch and Structured Streaming jobs that unpack reaction envelopes from a raw
topic dump, count them in event-time windows, validate ingest requests, audit
and relay the published counts, and fan results out to delivery clusters.
"""

__version__ = "0.1.0"
