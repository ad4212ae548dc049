"""Writing and re-reading tables.

Tables are Parquet folders, optionally partitioned by columns such as
(year, month).  Overwrites are dynamic: only the partitions present in the
written DataFrame are replaced, so a rerun of one month leaves the others
alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite", sort_by: Sequence[str] = (),
                find_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet.

    ``sort_by`` (leading with the partition columns, then finer ones) lays
    rows out before writing: range-partitioned on those columns, each task
    writes a contiguous run into one or two partition folders, so the file
    count follows the task count rather than tasks x partitions, and sorted
    within tasks, each file has tight min/max statistics, so point reads
    (one station, one month) skip most files.  The finer columns split a
    large partition folder over several tasks.

    Each row group gets a Bloom filter of the ``find_by`` columns, so that a read
    of one value skips those without it even where their range spans it.
    """
    if sort_by:
        if partition_by:
            df = df.repartitionByRange(*sort_by)
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    for name in find_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               schema: StructType | None = None) -> DataFrame:
    """The table at ``path``.  With a ``schema`` it may hold no rows, and
    partition columns keep their types whatever their values look like."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
