"""Mixes sources to target weights, in blocks of words apportioned by the Sainte-Laguë method.

Each source's documents are shuffled with a seed and concatenated into a stream, once per allowed
repeat, and the stream is split into equal blocks. Shard by shard, each block is allocated to the
source with the highest quotient of its target to 1, 3, 5, ..., giving integer quotas per shard. A
source fills its quotas with consecutive blocks from a seeded offset, so no document repeats before
all have been sampled, and only those at either end of that range are partially sampled.

Sources stay in DataFrames throughout, so there can be any number of them, of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.spans import let
from blotter.llm.tables import deduplicate_by_key, row_key, store
from blotter.llm.texts import find_words, flatten, slices_by_size
from blotter.operators.ranking import with_rank, with_running_total
from blotter.operators.relational import join_summary

# Maximum number of copies of one document that a task generates at a time.
LANE_COPIES = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Size and granularity settings for a mix.

    The mix samples ``share`` times the corpus word count, using no word more than ``max_repeats``
    times. Blocks have ``block_words`` words, or fewer if the smallest target would otherwise span
    fewer than ``min_blocks`` blocks.
    """

    share: float = 1.0
    max_repeats: int = 3
    n_shards: int = 40
    block_words: int = 2048
    min_blocks: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.max_repeats, self.n_shards, self.block_words) < 1 or self.share < 0:
            raise ValueError(
                "sizes must be positive, and the share must not be negative"
            )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` by cycling ``pattern``, in code-point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_rank(sources, [F.asc_nulls_last("source")], "place", start=0)
    weight = F.lit([float(weight) for weight in pattern])[F.col("place") % len(pattern)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build a per-row sampling plan from a table of ``source`` and ``weight``.

    Returns ``key``, ``doc_id``, ``source``, the ``size`` in words split on ASCII whitespace, the
    source's ``source_size`` and ``target``, the number of words ``taken``, and their ``portions``
    as structs of ``shard``, ``first_word`` and ``n_words``. Other columns are dropped.

    Targets are proportional to the weights but capped at ``max_repeats`` times the source size,
    with the excess redistributed by weight. Null is treated as a regular source. Sources without a
    positive weight are not sampled, and duplicate weight entries are summed. Tied quotients go to
    the first source by name. Ids only affect the shuffle order and may be null. Duplicate rows are
    counted separately.
    """
    size = F.arrow_udf(_count_words, "long")("text")
    doc_sizes = store(docs.select(row_key().alias("key"), "source", size.alias("size")))
    sources = _compute_source_targets(doc_sizes, weights, config)
    positive_target = F.when(F.col("target") > 0, F.col("target"))
    total_words, min_target = sources.agg(
        F.round(F.sum("target")), F.min(positive_target)
    ).first()
    block = config.block_words
    if config.min_blocks and min_target:
        block = max(1, min(block, int(min_target // config.min_blocks)))
    n_blocks = round((total_words or 0) / block)
    cumulative_blocks = [
        n_blocks * shard // config.n_shards for shard in range(1, config.n_shards + 1)
    ]
    quotas = apportion(sources, "target", cumulative_blocks)

    shuffled = doc_sizes.withColumn("draw", F.xxhash64(F.lit(config.seed), "key"))
    doc_offsets = with_running_total(
        shuffled, ["draw", "key"], "size", "tape_end", by=["source"]
    )
    plan = join_summary(doc_offsets, quotas, ["source"]).withColumn(
        "portions", _compute_portions(config, block)
    )
    n_sampled = F.aggregate(
        "portions.n_words", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    output_columns = ["key", "key.doc_id", "source", "size", "source_size", "target"]
    return plan.select(*output_columns, n_sampled.alias("taken"), "portions")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, unchanged, as many times as the plan samples it.

    Partially sampled documents are rounded to whole copies, and those without words are dropped.
    Rows with the same id, text and source count as one document, and one of them is replicated.
    """
    key = F.struct("key", "source").alias("key")
    n_copies = F.round(F.sum("taken") / F.max("size")).cast("long").alias("n_copies")
    copy_counts = plan.filter("taken > 0").groupBy(key).agg(n_copies)
    rows = docs.select(row_key().alias("key"), "source", F.struct("*").alias("row"))
    return _replicate_rows(
        deduplicate_by_key(rows.select(key, "row")), copy_counts
    ).select("row.*")


def extract_portions(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Extract the exact words assigned to each shard, with one row per portion of the plan.

    Returns ``doc_id``, ``source``, ``shard``, ``first_word``, ``n_words`` and ``text``. Whole
    documents are unchanged, and partial ones keep the whitespace after each word. Documents without
    words produce no rows, and duplicate rows each produce their own portions.
    """
    portions = plan.select("key", "source", "size", F.inline("portions"))
    copy_counts = portions.groupBy(*portions.columns).agg(
        F.count("*").alias("n_copies")
    )
    texts = docs.select(row_key().alias("key"), "text").dropDuplicates(["key"])
    words = F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0)
    excerpt = F.array_join(
        F.slice(words, F.col("first_word") + 1, F.col("n_words")), ""
    )
    text = (
        F.when(F.col("n_words") < F.col("size"), excerpt)
        .otherwise(F.col("text"))
        .alias("text")
    )
    sampled = _replicate_rows(texts, copy_counts)
    return sampled.select(
        "key.doc_id", "source", "shard", "first_word", "n_words", text
    )


def apportion(
    parties: DataFrame, votes_col: str, house_sizes: Sequence[int]
) -> DataFrame:
    """Add each party's Sainte-Laguë ``seats``, as an array with one entry per house size.

    The method is house-monotone: no party loses a seat as the house grows. Rounding each party's
    share of a house smaller by half the number of parties gives a lower bound on its seats, and a
    house that much larger gives an upper bound. Only quotients between the bounds are ranked.
    Parties must be distinct rows, and ties are broken by their columns in ascending order.
    """
    total_votes, n_parties = parties.agg(F.sum(votes_col), F.count("*")).first()
    sizes = F.array(*[F.lit(house).cast("long") for house in house_sizes])
    rows = parties.select(
        F.struct("*").alias("party"), F.posexplode(sizes).alias("house", "size")
    )
    party_votes = F.col("party")[votes_col]

    def round_quota(delta: float) -> Column:
        return F.floor(
            party_votes
            / (total_votes or 1)
            * F.greatest(F.col("size") + delta, F.lit(0))
            + 0.5
        )

    margin = n_parties / 2 + 1
    rows = rows.withColumns(
        {"seats": round_quota(-margin), "most": round_quota(margin)}
    )
    remaining = dict(
        rows.groupBy("house").agg(F.max("size") - F.sum("seats")).collect()
    )
    n_remaining = F.array(
        *[F.lit(remaining.get(house, 0)) for house in range(len(house_sizes))]
    )[F.col("house")]
    candidates = rows.filter("seats < most").selectExpr(
        "*", "explode(sequence(seats, most - 1)) AS held"
    )
    candidates = candidates.select(
        "party", "house", (party_votes / (2 * F.col("held") + 1)).alias("quotient")
    )
    order = [
        F.desc("quotient"),
        *(F.col("party")[name].asc_nulls_last() for name in parties.columns),
    ]
    awarded = with_rank(candidates, order, "rank", by=["house"]).filter(
        F.col("rank") <= n_remaining
    )
    seats = rows.select("party", "house", "seats").union(
        awarded.select("party", "house", F.lit(1))
    )
    seats_by_house = [
        F.sum(F.when(F.col("house") == n, F.col("seats")))
        for n in range(len(house_sizes))
    ]
    return (
        seats.groupBy("party")
        .agg(F.array(*seats_by_house).alias("seats"))
        .select("party.*", "seats")
    )


def _replicate_rows(rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Join on ``key`` and repeat each match ``n_copies`` times, splitting large counts over tasks."""
    copy_counts = store(copy_counts)
    n_copies = F.col("n_copies")
    joined = rows.join(copy_counts, "key")
    if not copy_counts.filter(n_copies > LANE_COPIES).isEmpty():
        # Set the count explicitly, or Spark coalesces these partitions, which are small until exploded.
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunk_starts = F.explode(F.sequence(F.lit(0), n_copies, F.lit(LANE_COPIES)))
        joined = joined.withColumn("first_copy", chunk_starts).repartition(
            n_partitions, "key", "first_copy"
        )
        n_copies = F.least(n_copies - F.col("first_copy"), F.lit(LANE_COPIES))
    return joined.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the ``source_size`` and ``target`` word count of each ``source``."""
    sizes_and_weights = doc_sizes.select("source", "size").unionByName(
        weights.select("source", F.col("weight").cast("double")),
        allowMissingColumns=True,
    )
    sources = sizes_and_weights.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
    )
    sources = store(sources.filter("source_size IS NOT NULL"))
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_repeats)
    # Water-filling: raise the level (words per unit of weight) until no more sources hit their cap.
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            target = F.least(weight * level, cap).alias("target")
            return sources.select("source", "source_size", target)
        level = next_level


def _compute_portions(config: MixConfig, block: int) -> Column:
    """Intersect a document's copies in the source stream with each shard's range of blocks."""
    size = F.col("size")
    source_size = F.col("source_size")
    n_blocks = F.greatest(F.ceil(source_size * config.max_repeats / block), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(config.seed), "source"), n_blocks) * block
    stream_length = n_blocks * block
    shard_ends = F.transform(
        "seats", lambda seats: F.least(seats * block, stream_length)
    )
    # Offsets are relative to the first sampled block. The range wraps at the end of the stream.
    offsets = [
        F.col("tape_end") - size + epoch * source_size - start + wrap * stream_length
        for epoch in range(config.max_repeats)
        for wrap in (0, 1)
    ]

    def split_by_shard(ends: Column, offset: Column) -> Column:
        def build_portion(end: Column, shard: Column) -> Column:
            portion_start = F.greatest(F.get(ends, shard - 1), F.lit(0), offset)
            return F.struct(
                shard.alias("shard"),
                (portion_start - offset).alias("first_word"),
                (F.least(end, offset + size) - portion_start).alias("n_words"),
            )

        return F.filter(
            F.transform(ends, build_portion), lambda portion: portion["n_words"] > 0
        )

    def build_all_portions(ends: Column) -> Column:
        sampled_offsets = F.filter(
            F.array(*offsets),
            lambda offset: (offset > -size) & (offset < F.element_at(ends, -1)),
        )
        return F.flatten(
            F.transform(sampled_offsets, lambda offset: split_by_shard(ends, offset))
        )

    return let(shard_ends, build_all_portions)


def _count_words(column: pa.Array) -> pa.Array:
    counts = [
        np.diff(find_words(flatten(column[part])).bounds)
        for part in slices_by_size(column)
    ]
    return pa.array(np.concatenate(counts))
