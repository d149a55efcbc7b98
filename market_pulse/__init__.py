"""market_pulse: social-post sentiment and stock-price analytics on Apache Spark.

The package lands two message feeds (posts and price ticks), cleans and
deduplicates them, labels each post positive, negative or neutral with an
MLlib TF-IDF classifier, checks data quality before every load, and keeps
per-minute sentiment and price tables that a dashboard queries by ticker and
time range.  Every job is a function from DataFrames to DataFrames; reading
and writing happen at the edges (``sources``), so the same transforms serve
batch and Structured Streaming.
"""

DEFAULT_ZONE = "America/New_York"

__all__ = ["DEFAULT_ZONE"]
