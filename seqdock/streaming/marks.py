"""Keeping the registry view's flags current from a stream of outcomes.

Outcomes recorded elsewhere (another cluster, a scheduler, an older run log) arrive as a
stream. Each micro-batch stores the distinct names of its successes as
``marks/stream=<key>/batch_id=<id>``, the key coming from the query's checkpoint location; a
replayed batch overwrites its own folder, so replays and repeated rows change nothing, and
another stream (or a new checkpoint) writes under its own key, so no mark is ever lost. The registry view (:meth:`seqdock.sources.Store.registry`) sets the flag
of every marked sample, and a flag never goes back to false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqdock.session import stream_key
from seqdock.sources.store import Store


def mark_batch(store: Store, batch: DataFrame, batch_id: int, stream: str = "default") -> None:
    """Store the distinct successful names of one micro-batch of outcomes of one stream."""
    (
        batch.filter(F.col("success"))
        .select("sample")
        .distinct()
        .write.mode("overwrite")
        .parquet(f"{store.path('marks')}/stream={stream}/batch_id={batch_id}")
    )


def stream_mark_processed(
    store: Store,
    outcomes: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that marks samples processed as their successful outcomes stream in."""
    store.create_registry()
    stream = stream_key(store.spark, checkpoint)
    writer = (
        outcomes.writeStream.foreachBatch(
            lambda batch, batch_id: mark_batch(store, batch, batch_id, stream)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
