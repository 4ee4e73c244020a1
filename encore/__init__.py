"""encore: listening-log analytics on Spark.

Cleans raw playback exports, loads a month-partitioned fact table, derives the
hourly and per-track summaries, reconciles them against the detail, profiles
data quality and answers the listening reports, all as lazy DataFrame
operators plus rerunnable batch and streaming jobs.
"""

__version__ = "0.1.0"
