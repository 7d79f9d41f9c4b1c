"""Helpers the corpus operators share: Arrow-batched maps, row keys and work tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import new_output_path

# Bytes of text handled at once inside a task; keeps numpy work in the CPU's caches.
SLICE_BYTES = 1 << 18
# Writer options for work tables that hold whole texts: a quarter less room than by default, for little time.
DENSE = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` under one name, so that the operators read alike."""
    return df.mapInArrow(run, schema)


def row_key(*columns: str) -> Column:
    """64-bit key of a row's content. Equal rows share it, which is what the operators want of repeated rows."""
    return F.xxhash64(*[F.col(c) for c in columns])


def work_table(df: DataFrame, job: str, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation.
    ``options`` go to the Parquet writer.
    """
    spark: SparkSession = df.sparkSession
    path = new_output_path(spark, job, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside give back the disk of their shuffles as soon as they end.

    Otherwise the files stay until the driver's garbage collector finds them. Run each frame only once inside.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``limit`` bytes together (one text at least)."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
