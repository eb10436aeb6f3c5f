"""Streaming ingest of an extract into a stored table holding each row once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.schema import SCHEMAS
from shoplens.streaming.common import append_to_log, new_log_rows, read_log, read_stream


def ingest_stream(spark: SparkSession, source_dir: str, table: str, key: str, target: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  after_batch: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Ingest the files of ``table`` landed in ``source_dir`` so far into the
    stored table ``target`` and return its rows.

    Redelivered copies are dropped against the stored table, late rows are
    kept whatever their age, and the checkpoint makes a restart resume after
    the last committed micro-batch.  The call processes what has landed and
    returns; run it again (same checkpoint) to pick up later files.
    ``after_batch`` gets each micro-batch once its rows are stored; after a
    crash it may get the same batch again.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        append_to_log(new_log_rows(spark, batch, target, key), target)
        if after_batch:
            after_batch(batch)

    query = (read_stream(spark, source_dir, table, max_files_per_trigger)
             .writeStream.foreachBatch(land)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_log(spark, target, table).select(*SCHEMAS[table].fieldNames())
