"""viewlytics: viewing-log analytics on Spark.

Turns daily JSON viewing logs of a TV operator into customer profiles:
flat bronze rows, watch time per content category, the most-watched
category, recency/frequency/monetary (RFM) scores and segments, and a
validated gold table, plus type-2 dimension history, table maintenance
jobs and streaming ingestion.  Every step is a plain ``DataFrame ->
DataFrame`` function built from Spark SQL expressions, so Catalyst plans
and distributes all of the work.
"""

__version__ = "0.1.0"
