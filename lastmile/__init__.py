"""Last-mile delivery operations analytics on Apache Spark.

Daily driver and hub scorecards, backlog, primary-hub assignment, vehicle mix
and productivity, time-of-day distributions of dispatches and pickups, raw
feed ingest, change-stream merges and streaming counters, all expressed as
lazy DataFrame transformations so Catalyst plans them for cluster scale.
"""

__all__ = ["config"]
