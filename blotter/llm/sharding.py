"""Build shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Documents are ordered by a seeded hash of their text, then by id. Each pass counts the exact number
of bytes below a set of probe keys, and the probes are refined until they converge on the shard
boundaries. These passes read only keys and sizes. The documents are then shuffled once, with only
the columns that are used downstream.

Large shards are split the same way into partitions, one per task. The histogram also gives each
partition's row offset, so rows are numbered without a second shuffle.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.tables import temp_column_name, store, text_or_empty
from blotter.llm.texts import lengths_to_bounds, run_starts
from blotter.storage import write_table

# Per-document overhead in a shard: an id and a length.
HEADER_BYTES = 16
PROBES_PER_SPLITTER = 16
# Caps the probes, which are sent to every task, at 32 MiB. Larger corpora get larger partitions.
MAX_PARTS = 1 << 17
_SIGN_OFFSET = 1 << 63


class Splitter(NamedTuple):
    """The first key of a partition and the number of rows before it."""

    key: int
    rows_below: int


class Histogram(NamedTuple):
    """The non-empty bins between probes: min and max keys, and cumulative totals at bin edges."""

    lowest: list[int]
    highest: list[int]
    bytes_below: np.ndarray
    rows_below: np.ndarray


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.005,
    part_bytes: int = 1 << 30,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard``, and zero-based ``slot`` in that shard.

    A shard's size deviates from the mean by at most ``tolerance`` times the mean or the size of the
    largest document, whichever is greater. Identical texts are adjacent, ordered by id, and only
    split across shards when that bound requires it. Rows with the same text and id are never split
    and count as one document for the bound. Null ids sort first. If there are fewer documents than
    shards, some shards are empty.
    """
    if not 1 <= n_shards <= MAX_PARTS:
        raise ValueError(f"there must be from 1 to {MAX_PARTS:,} shards")
    size = F.octet_length(text_or_empty()).cast("long") + HEADER_BYTES
    major_key = F.xxhash64(F.lit(seed), text_or_empty())
    minor_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-_SIGN_OFFSET))
    keys = store(
        docs.select(
            major_key.alias("major"), minor_key.alias("minor"), size.alias("size")
        )
    )
    total_bytes, max_doc_bytes = keys.agg(F.sum("size"), F.max("size")).first()
    partitions_per_shard = min(
        (total_bytes or 0) // (n_shards * part_bytes) + 1, MAX_PARTS // n_shards
    )
    n_partitions = n_shards * partitions_per_shard
    splitters = (
        find_splitters(keys, total_bytes, max_doc_bytes, n_partitions, tolerance)
        if total_bytes
        else []
    )

    # Compute the hash and size before the shuffle so that later steps don't need the text.
    hash_col = temp_column_name(docs)
    keyed_docs = docs.withColumns({hash_col: major_key, "size": size})
    partition_col = temp_column_name(keyed_docs)
    assigned = keyed_docs.withColumn(
        partition_col, _partition_id(splitters, F.col(hash_col), minor_key)
    )
    partitioned = assigned.repartitionById(n_partitions, partition_col)
    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        n - row_offsets[i - i % partitions_per_shard] for i, n in enumerate(row_offsets)
    ]
    slot_offset = F.from_json(F.lit(str(slot_offsets)), "array<long>")[
        F.col(partition_col)
    ]
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(hash_col, minor_key)
    )
    shard = F.floor(F.col(partition_col) / partitions_per_shard).cast("int")
    return partitioned.withColumns(
        {"shard": shard, "slot": slot_offset + row_number - 1}
    ).drop(partition_col, hash_col)


def write_shards(sharded: DataFrame, output: str) -> DataFrame:
    """Write the result of ``assign_shards`` to ``shards/shard=N``, sorting each file by slot."""
    return write_table(
        sharded.sortWithinPartitions("shard", "slot"), output, "shards", ["shard"]
    )


def find_splitters(
    keys: DataFrame,
    total_bytes: int,
    max_doc_bytes: int,
    n_partitions: int,
    tolerance: float,
) -> list[Splitter]:
    """Find the start of each partition after the first, omitting trailing empty partitions."""
    tolerance_bytes = tolerance * total_bytes / n_partitions / 2
    targets = [total_bytes * i / n_partitions for i in range(1, n_partitions)]
    search_ranges = Counter({(0, (1 << 128) - 1): len(targets)})
    splitters = []
    while targets:
        probes = {
            probe
            for key_range, n in search_ranges.items()
            for probe in _generate_probes(*key_range, n)
        }
        bins = _compute_histogram(keys, sorted(probes))
        pending_targets, search_ranges = [], Counter()
        bin_indices = np.searchsorted(bins.bytes_below, targets, "right") - 1
        for target, bin_index in zip(targets, bin_indices.tolist(), strict=True):
            error, edge = min(
                (abs(bins.bytes_below[edge] - target), edge)
                for edge in (bin_index, bin_index + 1)
            )
            low = bins.lowest[bin_index]
            high = bins.highest[bin_index]
            is_single_text = low >> 64 == high >> 64
            if (
                error > max(tolerance_bytes, max_doc_bytes / 2 if is_single_text else 0)
                and low < high
            ):
                pending_targets.append(target)
                search_ranges[low, high] += 1
            elif edge < len(bins.lowest):
                splitters.append(
                    Splitter(bins.lowest[edge], int(bins.rows_below[edge]))
                )
        targets = pending_targets
    return sorted(splitters)


def _generate_probes(low: int, high: int, n_targets: int) -> Iterator[int]:
    """Generate evenly spaced keys, aligned to text hashes unless the range has only one hash."""
    shift = 0 if low >> 64 == high >> 64 else 64
    n_steps = PROBES_PER_SPLITTER * n_targets
    start = low >> shift
    width = (high >> shift) - (low >> shift) + 1
    probes = ((start + width * step // n_steps) << shift for step in range(n_steps + 1))
    return (probe for probe in probes if probe < 1 << 128)


def _compute_histogram(keys: DataFrame, probes: Sequence[int]) -> Histogram:
    """Compute a histogram of at most ``len(probes) + 1`` bins in one pass over the keys."""
    edges = _keys_to_bytes(probes)

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("major", "ascending"), ("minor", "ascending")])
            bins = np.searchsorted(
                edges, _pack_keys(batch["major"], batch["minor"]), "right"
            )
            bounds = np.append(run_starts(bins), len(bins))
            sorted_keys = batch.select(["major", "minor"]).to_struct_array()
            yield pa.record_batch(
                {
                    "bin": bins[bounds[:-1]],
                    "lowest": sorted_keys.take(bounds[:-1]),
                    "highest": sorted_keys.take(bounds[1:] - 1),
                    "bytes": np.add.reduceat(batch["size"].to_numpy(), bounds[:-1]),
                    "rows": np.diff(bounds),
                }
            )

    key_type = "struct<major: long, minor: long>"
    schema = f"bin long, lowest {key_type}, highest {key_type}, bytes long, rows long"
    agg_funcs = {"lowest": F.min, "highest": F.max, "bytes": F.sum, "rows": F.sum}
    partials_by_bin = keys.mapInArrow(aggregate_batches, schema).groupBy("bin")
    bins = partials_by_bin.agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )
    bins = bins.toArrow().sort_by("bin")
    min_keys, max_keys = (
        [
            (key["major"] + _SIGN_OFFSET) << 64 | (key["minor"] + _SIGN_OFFSET)
            for key in bins[name].to_pylist()
        ]
        for name in ("lowest", "highest")
    )
    return Histogram(
        min_keys,
        max_keys,
        *(lengths_to_bounds(bins[name].to_numpy()) for name in ("bytes", "rows")),
    )


def _partition_id(
    splitters: Sequence[Splitter], major_key: Column, minor_key: Column
) -> Column:
    edges = _keys_to_bytes([splitter.key for splitter in splitters])

    @F.arrow_udf("int")
    def partition_udf(major_keys: pa.Array, minor_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(edges, _pack_keys(major_keys, minor_keys), "right"),
            pa.int32(),
        )

    return partition_udf(major_key, minor_key)


def _keys_to_bytes(keys: Sequence[int]) -> np.ndarray:
    """Encode 128-bit keys as order-preserving byte strings that NumPy can search."""
    return np.array([key.to_bytes(16) for key in keys], "S16")


def _pack_keys(major_keys: pa.Array, minor_keys: pa.Array) -> np.ndarray:
    unsigned_keys = (
        np.column_stack([major_keys.to_numpy(), minor_keys.to_numpy()]).view(np.uint64)
        ^ _SIGN_OFFSET
    )
    return unsigned_keys.astype(">u8").view("S16").ravel()
