"""Intermediate tables in the cluster's shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tollgauge.runtime import run_folder


class Workspace:
    """A fresh folder for one run of a job, with tables written to it and read back.

    ``save`` cuts the lineage of a frame the way a reliable checkpoint does, in a
    compressed and column-prunable form. ``drop`` deletes a table that this
    workspace wrote. Tables behind a returned frame stay, since Spark reads them later.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, f"llm/{job}")
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        if name in self._written:
            self._written.discard(name)
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def without_repeats(space: Workspace, docs: DataFrame) -> DataFrame:
    """The documents with rows delivered twice (equal ``doc_id`` and ``text``) left once.

    Only documents whose id repeats are compared; where none does, no text moves.
    """
    repeated = space.save(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated_ids")
    again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(again).select(docs.columns)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
