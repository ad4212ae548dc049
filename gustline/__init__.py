"""gustline: keyed sensor time series on Spark.

Ingests comma-separated weather-station readings from message topics or
feed folders, keeps the latest reading per station-hour, computes sliding
means per key, raises alarms for readings that stray from their mean and
summarises temperatures per station and month.  Every operator is a
DataFrame -> DataFrame function, so the same code serves tables and streams.
"""

__version__ = "0.1.0"
