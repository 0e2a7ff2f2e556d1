"""Input tables, and intermediate tables in the shared folder.

Loops and multi-pass operators write their intermediate tables as Parquet under
``spark.checkpoint.dir``. That cuts the lineage, survives lost executors, and
lets adaptive execution split skewed joins, which needs plain scans on both sides.
"""

from __future__ import annotations

import posixpath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import shared_root


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


class Scratch:
    """A new folder for one operator call; every table in it is written by that call."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._root = posixpath.join(shared_root(spark), "basketlens", "llm", f"{name}-{uuid4().hex}")
        self._paths: dict[int, str] = {}
        self._written = 0

    def store(self, frame: DataFrame) -> DataFrame:
        """Write the frame and return a frame that reads the written copy."""
        path = posixpath.join(self._root, str(self._written))
        self._written += 1
        frame.write.option("compression", "zstd").parquet(path)
        table = self._spark.read.schema(frame.schema).parquet(path)
        self._paths[id(table)] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``store`` returned and nothing reads any more."""
        jvm = self._spark.sparkContext._jvm
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(conf).delete(path, True)
