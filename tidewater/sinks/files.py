"""Durable table outputs for batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as parquet at ``path``."""
    df.write.mode(mode).parquet(path)


def stream_to_table(stream: DataFrame, path: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None,
                    output_mode: str = "append", query_name: str | None = None) -> StreamingQuery:
    """Append a stream's rows to a parquet table, exactly once per row.

    The file sink logs committed files next to the data, and the checkpoint
    keeps source offsets and state, so a restart resumes without loss or
    repeats.
    """
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now and not processing_time \
        else writer.trigger(processingTime=processing_time or "0 seconds")
    return writer.start()


def batch_outputs(outputs: dict[str, tuple[Callable[[DataFrame], DataFrame], str]],
                  prepare: Callable[[DataFrame, int], DataFrame] | None = None
                  ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several tables per micro-batch.

    ``prepare(batch, batch_id)`` (optional) transforms the micro-batch once;
    its result is cached for the duration of the batch so that every output
    reuses it.  Each output ``name -> (build, path)`` writes
    ``build(prepared)`` to ``<path>/batch_id=<id>`` with overwrite, so a
    micro-batch that is run again after a failure replaces its own files and
    nothing else.  Readers of ``path`` see one table with a ``batch_id``
    column.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        prepared = prepare(batch, batch_id) if prepare else batch
        prepared.persist()
        try:
            for build, path in outputs.values():
                build(prepared).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            prepared.unpersist()
    return write


def read_batches(spark, path: str) -> DataFrame:
    """Read a table written by :func:`batch_outputs`, without ``batch_id``."""
    return spark.read.parquet(path).drop("batch_id")


def stream_foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None,
                         output_mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch of ``stream``."""
    writer = (stream.writeStream.foreachBatch(fn).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now and not processing_time \
        else writer.trigger(processingTime=processing_time or "0 seconds")
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a stream started with ``availableNow`` to drain its input."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
