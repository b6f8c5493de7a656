"""Intermediate tables written to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hourtide.session import make_run_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


class ScratchDir:
    """A scratch directory for one operator's intermediate tables, stored as compressed Parquet.

    When used as a context manager, it deletes the directory on exit, so no result may still depend on it.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self._folder = make_run_path(spark, job)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` to Parquet and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with _releasing_shuffles(self.spark):
            df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def store_by(self, df: DataFrame, key: str) -> DataFrame:
        """Like ``store``, but bucket by ``key`` so that joins and aggregations on it do not shuffle the table."""
        table_name = f"hourtide_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), key
        )
        with _releasing_shuffles(self.spark):
            writer.saveAsTable(
                table_name,
                "parquet",
                path=f"{self._folder}/{table_name}",
                compression="zstd",
            )
        bucketed_df = self.spark.table(table_name)
        # Bucketing requires a catalog table. Dropping it is safe: the DataFrame retains the bucket spec,
        # and an external table's files are not deleted.
        self.spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df
