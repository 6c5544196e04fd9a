"""Replay stored telemetry through a streaming job, to rebuild its tables or test it on a recorded week."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadlens.functions.clock import to_micros
from loadlens.operators.polls import get_poll_arrivals
from loadlens.schemas import INPUTS
from loadlens.sources.folders import read_texts
from loadlens.sources.landed import stream_table
from loadlens.storage.scratch import materialize, allocate_scratch_folder
from loadlens.streaming.runner import await_streams

NUM_REPLAY_BATCHES = 2


class TableReplay:
    """Replay all rows of an input table, unchanged, as a ``stream`` of micro-batches.

    Rows are split into equal-width buckets on the numeric expression ``order``. Each bucket is delivered at once, as a
    folder, and forms one micro-batch. Bucket bounds are computed from ``bounds_df``, which defaults to ``rows``.
    Columns missing from ``rows`` are not written and are read back as null.
    """

    def __init__(
        self,
        rows: DataFrame,
        table: str,
        order: Column,
        num_batches: int = NUM_REPLAY_BATCHES,
        bounds_df: DataFrame | None = None,
    ) -> None:
        folder = allocate_scratch_folder(rows.sparkSession, "replay")
        self._waiting = folder / "waiting"
        self._landed = folder / "landed"
        bounds = (
            (bounds_df or rows)
            .agg(F.struct(F.min(order).alias("first"), F.max(order).alias("last")))
            .scalar()
        )
        batch_number = F.least(
            F.width_bucket(order, "span.first", "span.last", F.lit(num_batches)),
            F.lit(num_batches),
        )
        (
            rows.withColumn("span", bounds)
            .select(
                *(name for name in INPUTS[table].names if name in rows.columns),
                batch_number.alias("delivery"),
            )
            .write.parquet(self._waiting.path, partitionBy="delivery")
        )
        self._landed.make_folder()
        self.deliveries = num_batches
        self.stream = stream_table(rows.sparkSession, self._landed.path, table)

    @classmethod
    def polls_in_order(
        cls, snapshots: DataFrame, table: str, num_batches: int = NUM_REPLAY_BATCHES
    ) -> TableReplay:
        """Replay complete polls in event-time order."""
        return cls(
            snapshots.drop("landed_ts"), table, to_micros("poll_ts"), num_batches
        )

    @classmethod
    def polls_together(
        cls, tables: dict[str, DataFrame], num_batches: int = NUM_REPLAY_BATCHES
    ) -> list[TableReplay]:
        """Replay several tables like :meth:`polls_in_order`, with aligned batch boundaries."""
        poll_times = reduce(
            DataFrame.union, (rows.select("poll_ts") for rows in tables.values())
        )
        order = to_micros("poll_ts")
        return [
            cls(rows.drop("landed_ts"), table, order, num_batches, poll_times)
            for table, rows in tables.items()
        ]

    @classmethod
    def polls_as_they_arrived(
        cls, snapshots: DataFrame, table: str, num_batches: int = NUM_REPLAY_BATCHES
    ) -> TableReplay:
        """Replay complete polls in arrival order, reproducing late arrivals."""
        with_arrival_ts = snapshots.join(
            materialize(get_poll_arrivals(snapshots)), "poll_ts"
        )
        return cls(with_arrival_ts, table, to_micros("arrived_ts"), num_batches)

    @classmethod
    def rows_as_they_landed(
        cls, rows: DataFrame, table: str, num_batches: int = NUM_REPLAY_BATCHES
    ) -> TableReplay:
        """Replay individual events or snapshots in arrival order."""
        return cls(rows, table, to_micros("landed_ts"), num_batches)

    @classmethod
    def request_logs(
        cls, documents: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
    ) -> TableReplay:
        """Replay complete request logs in arbitrary order, given either their contents or a file listing."""
        if "xml_text" not in documents.columns:
            documents = read_texts(documents).toDF("file_name", "xml_text")
        return cls(documents, "request_files", F.hash("file_name"), num_batches)

    def deliver(self, batch_number: int) -> None:
        """Move one batch's files into the landing folder. ``batch_number`` is 1-based."""
        batch_folder = self._waiting / f"delivery={batch_number}"
        if batch_folder.exists():
            batch_folder.move_to(self._landed / f"delivery-{batch_number}")


def run_replays(
    start_job: Callable[[], StreamingQuery | Sequence[StreamingQuery]],
    *replays: TableReplay,
) -> None:
    """Deliver each batch, then start the job in drain mode and wait for it. Each run resumes from the checkpoint."""
    for batch_number in range(1, max(replay.deliveries for replay in replays) + 1):
        for replay in replays:
            replay.deliver(batch_number)
        await_streams(start_job())
