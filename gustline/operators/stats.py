"""Monthly temperature statistics per station.

High, low, mean and the population variance and standard deviation (divide
by n), as a partial-then-final hash aggregate.  A NaN temperature makes all
five statistics NaN; Spark orders NaN above every number, so ``min`` alone
would silently skip it, hence the explicit rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _nan_if(flag: Column, value: Column) -> Column:
    return F.when(flag, F.lit(float("nan"))).otherwise(value)


def monthly_statistics(readings: DataFrame,
                       group: Sequence[str] = ("wsid", "year", "month"),
                       update_time: Column | None = None) -> DataFrame:
    """Statistics of non-null temperatures per group; -9999 is a value.

    ``update_time`` defaults to the query's current time, one value per run.
    """
    temps = readings.where(F.col("temperature").isNotNull())
    has_nan = F.max(F.isnan("temperature").cast("int")) == 1
    stats = temps.groupBy(*group).agg(
        has_nan.alias("_nan"),
        F.max("temperature").alias("high"),
        F.min("temperature").alias("low"),
        F.avg("temperature").alias("mean"),
        F.var_pop("temperature").alias("variance"),
        F.stddev_pop("temperature").alias("stdev"),
    )
    stamp = update_time if update_time is not None else F.current_timestamp()
    nan = F.col("_nan")
    return stats.select(
        *group,
        *[_nan_if(nan, F.col(c)).alias(c) for c in ("high", "low", "mean", "variance", "stdev")],
        stamp.alias("update_time"),
    )
