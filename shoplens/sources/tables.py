"""Tables that this run or earlier ones have written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.session import scratch_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names, or else on the session's default one."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The parquet table at ``path``, or no rows if none was written yet.

    Only a missing table counts as empty; one that can't be read is an error.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder, and read back.

    Cuts the lineage: whatever reads the result survives lost executors
    without running the plan behind it again, and Spark knows its size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df``, a table of ids, to be broadcast in a join if it has ``max_rows`` or fewer."""
    return F.broadcast(df) if df.count() <= max_rows else df
