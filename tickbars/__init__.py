"""tickbars: market-trade processing on Spark.

Flatten and normalise raw JSON trade frames, encode, decode and relay keyed
topic records, and compute open/high/low/close candles over event-time windows,
in batch or with Structured Streaming.  Every transform is a plain function from
DataFrame to DataFrame built on Spark's own expressions, so one code path serves
historical tables and live streams.
"""

__version__ = "0.1.0"
