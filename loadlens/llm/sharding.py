"""Size-balanced sharding using a fixed set of virtual slots.

Each record is hashed to a slot that never changes. A small, versioned map assigns slots to shards. Rebalancing or
changing the shard count updates the map, and only records in the reassigned slots have to move.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm.columns import long_array_literal, null_to_empty
from loadlens.storage.location import HadoopPath

NUM_SLOTS = 8192
ID_BYTES = 8


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard mapping, where slot ``s`` is assigned to shard ``owners[s]``."""

    version: int
    shards: int
    owners: list[int]

    def moved_slots(self, previous: SlotMap) -> list[int]:
        """Return the slots reassigned since ``previous``, whose records have to be copied."""
        return [
            slot
            for slot, (old, new) in enumerate(
                zip(previous.owners, self.owners, strict=True)
            )
            if old != new
        ]


class SlotMapStore:
    """Append-only store of slot maps, with one immutable, atomically written file per version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopPath(spark, path)

    def _file(self, version: int) -> HadoopPath:
        return self._folder / f"slots-{version:08d}.json"

    def read(self, version: int) -> SlotMap:
        return SlotMap(**json.loads(self._file(version).read_text()))

    def latest(self) -> SlotMap | None:
        name = self._folder.last_name("slots-*.json")
        return (
            SlotMap(**json.loads((self._folder / name).read_text())) if name else None
        )

    def add(self, slot_map: SlotMap) -> None:
        self._file(slot_map.version).create_text(json.dumps(asdict(slot_map)))


def rebalance(
    previous: SlotMap | None,
    slot_bytes: Sequence[int],
    shards: int,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next, rebalanced version of the slot map, or ``previous`` itself if nothing changes.

    Unassigned slots go to the smallest shard, largest slot first. Slots then move to the smallest shard from shards
    that exceed it by more than ``tolerance`` times the mean size, for as long as a move narrows the gap.
    """
    shard_slots: list[set[int]] = [set() for _ in range(shards)]
    unassigned = []
    for slot in range(len(slot_bytes)):
        if previous and previous.owners[slot] < shards:
            shard_slots[previous.owners[slot]].add(slot)
        else:
            unassigned.append(slot)
    loads = [sum(slot_bytes[slot] for slot in slots) for slots in shard_slots]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned, key=lambda slot: -slot_bytes[slot]):
        if not slot_bytes[slot]:
            shard_slots[slot % shards].add(slot)
            continue
        shard = load_heap[0][1]
        shard_slots[shard].add(slot)
        loads[shard] += slot_bytes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    while move := _find_best_move(
        shard_slots, loads, slot_bytes, tolerance * sum(loads) / shards
    ):
        slot, source, target = move
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        loads[source] -= slot_bytes[slot]
        loads[target] += slot_bytes[slot]

    owners = [
        shard
        for _, shard in sorted(
            (slot, shard) for shard, slots in enumerate(shard_slots) for slot in slots
        )
    ]
    if previous and (previous.shards, previous.owners) == (shards, owners):
        return previous
    return SlotMap(previous.version + 1 if previous else 1, shards, owners)


def _find_best_move(
    shard_slots: list[set[int]],
    loads: list[int],
    slot_bytes: Sequence[int],
    allowed_gap: float,
) -> tuple[int, int, int] | None:
    """Return ``(slot, source, target)`` for a move to the smallest shard from the largest eligible one, if any."""
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    for source in reversed(sources):
        gap = loads[source] - loads[target]
        if gap <= allowed_gap:
            break
        if candidates := [
            (abs(gap - 2 * slot_bytes[slot]), slot)
            for slot in shard_slots[source]
            if 0 < slot_bytes[slot] < gap
        ]:
            return min(candidates)[1], source, target
    return None


def with_virtual_slots(docs: DataFrame, slots: int = NUM_SLOTS) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 8 for the id), ``text_crc32`` and ``virtual_slot``.

    The id and checksum are hashed together to avoid skew from duplicate texts or duplicate ids.
    """
    content = null_to_empty("text").cast("binary")
    metadata_cols = {
        "size": F.length(content).cast("long") + ID_BYTES,
        "text_crc32": F.crc32(content),
    }
    slot = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")
    return docs.withColumns(metadata_cols).withColumn("virtual_slot", slot)


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``shard``, ``map_version`` and the :func:`with_virtual_slots` columns without a shuffle."""
    shard = long_array_literal(slot_map.owners)[F.col("virtual_slot")].cast("int")
    slotted = with_virtual_slots(docs, len(slot_map.owners))
    return slotted.withColumns({"shard": shard, "map_version": F.lit(slot_map.version)})


def shard_documents(
    docs: DataFrame, store: SlotMapStore, shards: int, slots: int = NUM_SLOTS
) -> DataFrame:
    """Rebalance the stored slot map for ``docs``, then add ``position`` and the :func:`assign_shards` columns.

    ``position`` is a contiguous, zero-based row index within each shard, ordered by slot. ``slots`` applies only to an
    empty store; set it to a few hundred times the maximum expected shard count.

    Null text is treated as empty, and null ids are hashed like any other. Duplicate rows are kept at adjacent
    positions. Texts are never split, so one that exceeds the target shard size produces an oversized shard.
    """
    previous = store.latest()
    slots = len(previous.owners) if previous else slots
    if not 0 < shards <= slots:
        raise ValueError(f"the number of shards must be between 1 and {slots}")
    slot_rows, slot_bytes = [0] * slots, [0] * slots
    slot_stats = (
        with_virtual_slots(docs, slots)
        .groupBy("virtual_slot")
        .agg(F.count("*"), F.sum("size"))
    )
    for slot, row_count, size in slot_stats.collect():
        slot_rows[slot], slot_bytes[slot] = row_count, size

    slot_map = rebalance(previous, slot_bytes, shards)
    if slot_map is not previous:
        store.add(slot_map)

    shard_rows, slot_offsets = [0] * shards, []
    for shard, row_count in zip(slot_map.owners, slot_rows):
        slot_offsets.append(shard_rows[shard])
        shard_rows[shard] += row_count
    index_in_slot = (
        F.row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
        )
        - 1
    )
    return assign_shards(docs, slot_map).withColumn(
        "position",
        long_array_literal(slot_offsets)[F.col("virtual_slot")] + index_in_slot,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`shard_documents` to a new directory as sorted Parquet, partitioned by ``shard``."""
    ordered = sharded.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    ordered.write.partitionBy("shard").parquet(path)
