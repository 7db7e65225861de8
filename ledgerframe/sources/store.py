"""A folder of Parquet tables that jobs write and read back.

Spark cannot overwrite a Parquet path it is reading from, so jobs never update a
table in place: each write goes to a new name (or a new store), and later steps read
the written files, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    """Named Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
        """Write `df` as table `name` and return a DataFrame over the written files
        (read with the known schema, so no file footer is opened to infer it)."""
        df.write.mode(mode).parquet(self.path(name))
        return self.read(name, df.schema if mode == "overwrite" else None)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write_bucketed(self, df: DataFrame, name: str, buckets: int, column: str) -> DataFrame:
        """Write `df` as a catalog table hash-bucketed on `column`, files kept in this store.

        Bucketed tables need the catalog so that later joins and aggregations on
        `column` can skip their shuffle; the files still live under the store root.
        """
        table = f"{name}_{zlib.crc32(self.root.encode()):08x}"
        (df.write.mode("overwrite").bucketBy(buckets, column).sortBy(column)
         .option("path", self.path(name)).saveAsTable(table))
        return self.spark.table(table)
