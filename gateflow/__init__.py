"""gateflow: parking-gate event analytics on Apache Spark.

Cameras at parking sites post pages of vehicle detections.  gateflow turns
those pages into one de-duplicated event table, pairs each entry with its
next exit to measure how long vehicles stay, and answers the search, count,
time-series, period-comparison, export and live-counter questions of a
parking operator -- all as Spark DataFrame plans and Structured Streaming
jobs.
"""

__version__ = "0.1.0"
