"""runnel: event-stream and changing-table jobs on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions for message topics
(JSON, CSV and keyed upsert topics landed as message tables), change-data-capture
logs, regular, interval and as-of joins, tumbling-window and trailing-range
aggregates, changelogs with retractions, and watermark-based late-data handling.
Every function works on the whole input and lets Spark partition the work.
"""

__version__ = "0.1.0"
