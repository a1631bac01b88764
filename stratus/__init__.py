"""Spark-native analytics for hourly weather observations.

The library turns saved weather-service answers and staged CSV files into a
validated hourly fact table, keeps a location dimension, enriches observations
with conditions, regions and seasons, and produces reports, pivots,
data-quality profiles and chart-ready distributions.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole chain: filters and column selections reach the Parquet scan, small
dimensions are broadcast when the optimizer's size estimate allows it, and
aggregations combine map-side before any shuffle.

Packages:

- ``functions``: column expressions (code decoding, units, calendar, seasons,
  keys, exact rounded means).
- ``sources``: table readers, saved-response parsing, staged-CSV parsing and the
  remote fetch.
- ``operators``: joins, reports, pivots, rankings, profiles, quality checks,
  coverage and distributions over DataFrames.
- ``plans``: runnable jobs that read a folder of tables and return one result.
- ``streaming``: Structured Streaming versions of the daily summary, condition
  counts and response ingestion.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
