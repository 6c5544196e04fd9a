"""Start and await streaming queries that write to a tracking store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadlens.settings import require_parameters
from loadlens.storage.scratch import scratch_scope
from loadlens.storage.tracking import TrackingStore


def start_stream(
    stream: DataFrame,
    store: TrackingStore,
    name: str,
    write_batch: Callable[[DataFrame], None],
    *,
    interval_s: float,
    drain: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch, triggered every ``interval_s`` seconds.

    With ``drain``, process all available data and then stop.
    """
    require_parameters(interval_s=interval_s)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch)

    trigger = (
        {"availableNow": True}
        if drain
        else {"processingTime": f"{round(interval_s * 1000)} milliseconds"}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", store.checkpoint(name)
    )
    return writer.outputMode(output_mode).trigger(**trigger).start()


def await_streams(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
