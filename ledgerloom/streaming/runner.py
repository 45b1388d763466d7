"""Helpers for running a streaming query that writes to a ``TableStore``."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.scratch import cached
from ledgerloom.storage.tables import TableStore

BatchUpdateFn = Callable[[TableStore, DataFrame], None]


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so that they share a checkpoint and a commit. Use ``get_stream_rows`` to separate them."""
    tagged_streams = [
        df.select(F.struct("*").alias(name)) for name, df in streams.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_streams,
    )


def get_stream_rows(batch: DataFrame, stream_name: str) -> DataFrame:
    """Extract the rows of one source stream from a ``union_streams`` micro-batch."""
    return batch.filter(f"{stream_name} IS NOT NULL").select(f"{stream_name}.*")


def get_batch_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the ``keys`` columns across all source streams of a ``union_streams`` micro-batch in a single pass."""
    return batch.select(
        *(
            F.coalesce(
                *(f"{stream_name}.{key}" for stream_name in batch.columns)
            ).alias(key)
            for key in keys
        )
    )


def apply_batch_once(
    store: TableStore, update_fn: BatchUpdateFn, batch: DataFrame, batch_id: int
) -> None:
    """Commit a micro-batch atomically with its ID. Skip committed batches, which Spark may replay after a restart."""
    if batch_id <= store.progress.get("batch", -1):
        return
    with cached(batch), store.transaction():
        update_fn(store, batch)
        store.progress["batch"] = batch_id


def start(
    stream_df: DataFrame,
    update_fn: BatchUpdateFn,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the store's checkpoint.

    The query polls for new input every ``trigger_interval``, such as ``"1 minute"``. Without an interval, it processes
    all available input and stops.
    """
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch, batch_id: apply_batch_once(store, update_fn, batch, batch_id)
        )
        .option("checkpointLocation", store.folder.path_of("_checkpoint"))
        .trigger(
            **(
                {"availableNow": True}
                if trigger_interval is None
                else {"processingTime": trigger_interval}
            )
        )
        .start()
    )
