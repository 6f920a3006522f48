"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_path


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new path under the shared folder; what was written there is removed when the block ends."""
    path = fresh_path(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a DataFrame as Parquet under the shared folder and reads it back.

    A written table cuts the lineage, is computed once however often it is read, and outlives any
    executor. The tables are removed when the block ends, so a result that leaves the block must
    not read them."""
    with scratch_folder(spark, name) as folder:
        numbers = count()

        def store(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(numbers)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store
