"""Continuous request parsing and scoring with Structured Streaming.

Requests are read as a file stream.  Each micro-batch is parsed (and scored)
with the same functions as the batch jobs and written by ``foreachBatch`` to
two sinks, rows and rejects, under a folder named by the batch id and
replaced as a whole.  A batch that is re-run after a failure or a restart
therefore rewrites exactly its own output, and the checkpoint records which
source files each batch covered: nothing is lost or written twice.  The
parsing is stateless, so no event-time window or watermark is involved and
late requests are processed like any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

BatchFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@dataclass
class StreamPaths:
    rows: str
    rejects: str
    checkpoint: str


def run_request_stream(spark: SparkSession, folder: str, pattern: str, paths: StreamPaths, handle: BatchFn,
                       max_files_per_trigger: int = 1000, schema=None) -> None:
    """Process every request file in ``folder`` matching ``pattern`` and stop (``availableNow``).

    A match may also be a folder, as Spark writes a table: then the files in it are read.

    ``handle`` turns one micro-batch of requests into ``(rows, rejects)``.
    Running again with the same ``paths`` continues after the last completed
    batch and picks up only files that arrived since.
    """
    # The braces make every pattern a glob: a stream takes a plain path for a folder, but the match may be a file.
    arriving = f"{folder.rstrip('/')}/{{{pattern}}}"
    schema = schema or spark.read.parquet(arriving).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(arriving)
    # an empty batch numbered -1 fixes both sinks' schemas even if no file ever arrives
    empty_rows, empty_rejects = handle(spark.createDataFrame([], schema))
    empty_rows.write.mode("overwrite").parquet(f"{paths.rows}/batch=-1")
    empty_rejects.write.mode("overwrite").parquet(f"{paths.rejects}/batch=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # both sinks read it
        rows, rejects = handle(batch)
        rows.write.mode("overwrite").parquet(f"{paths.rows}/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{paths.rejects}/batch={batch_id}")
        batch.unpersist()

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_stream_output(spark: SparkSession, path: str) -> DataFrame:
    """Everything the stream has written to one sink; rows repeated by client retries count once."""
    return spark.read.parquet(path).drop("batch").distinct()
