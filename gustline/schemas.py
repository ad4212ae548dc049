"""Schemas of the tables the pipeline reads and writes.

All times are UTC.  A reading is keyed by (wsid, date, year, month, day,
hour) with ``date`` spelled as on the wire, so ``2024-3-1`` and
``2024-03-01`` are different keys.
"""

from pyspark.sql import types as T

# The station-hour key of the raw readings table.
READING_KEY = ["wsid", "date", "year", "month", "day", "hour"]

# The fifteen columns of a typed reading, in table order.
READING_COLUMNS = [
    "wsid", "date", "year", "month", "day", "hour",
    "temperature", "dewpoint", "pressure", "wind_direction", "wind_speed",
    "sky_condition", "sky_condition_text", "one_hour_precip", "six_hour_precip",
]

READING_SCHEMA = T.StructType([
    T.StructField("wsid", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("dewpoint", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("wind_direction", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("sky_condition", T.IntegerType()),
    T.StructField("sky_condition_text", T.StringType()),
    T.StructField("one_hour_precip", T.DoubleType()),
    T.StructField("six_hour_precip", T.DoubleType()),
])

# A message as read from a topic: its payload plus its position.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# (topic, partition, offset) identifies a message.
MESSAGE_ID = ["topic", "partition", "offset"]

# Arrival order of messages: producer time, then position.  It is total.
ARRIVAL_ORDER = ["timestamp", "topic", "partition", "offset"]

MONTHLY_COLUMNS = ["wsid", "year", "month", "high", "low", "mean",
                   "variance", "stdev", "update_time"]

MOVING_AVERAGE_COLUMNS = ["wsid", "event_time", "temperature_moving_avg", "readings"]

ALARM_COLUMNS = ["topic", "partition", "offset", "key", "event_time",
                 "moving_avg", "temperature", "message"]

# Topic names used by the feeder and the analyzer.
RAW_TOPIC = "weather.rawdata"
ALARM_TOPIC = "weather.abnormal"
