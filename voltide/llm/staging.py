"""Shared steps of the corpus operators: reading tables, staging results, cutting Arrow batches."""

from __future__ import annotations

import gc
import os
import time
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.session import scratch_path

BROADCAST_IDS = 1_000_000  # ids sent to every task at most


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    The files outlive the executors that wrote them, so later steps never recompute them.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.staged_at = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files that ``staged`` wrote for ``table``; nothing may read them any more."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(table.staged_at)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    release_shuffles(table.sparkSession)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once its driver has collected their plans, which can otherwise take longer than
    the rest of a job.  A first collection frees what still holds the plans, and a second the
    plans themselves.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.3)  # the objects are let go in the background


def few(ids: DataFrame) -> DataFrame:
    """``ids``, to be sent to every task if they are few enough.

    Joined with them, texts stay where they are; with more, both sides are shuffled.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, behind as many underscores as it takes for no column of ``docs`` to have it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(docs: DataFrame, name: str = "_row") -> DataFrame:
    """``docs`` with a number ``name`` for each row, written so that every later read finds the same.

    Decisions come back to their rows by it: ids can be null, or shared by different texts.
    """
    return staged(docs.withColumn(name, F.monotonically_increasing_id()), "rows")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to the TOKENIZER_DIR variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``text``, or one longer row.

    Bounds the memory of a Python worker whatever the length of the texts.
    """
    for batch in batches:
        column = batch.column(text)
        sizes = pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
