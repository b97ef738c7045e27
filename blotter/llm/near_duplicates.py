"""Groups near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

1. Compute all signatures in one scan. Link documents with identical shingle sets and keep one as
   their representative.
2. Bucket documents by band, using each bucket's smallest id as its pivot. Buckets with the same
   pivot form a neighbourhood, so a text is shuffled once per pivot rather than once per band.
3. Partition neighbourhoods into tiles of bounded size. Each task compares the full shingle sets in
   a tile and returns only a spanning forest of the edges.
4. For oversized neighbourhoods that span several tiles, compare members across tiles only where
   that could change a group. No candidate is skipped unless a bound proves it dissimilar.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import shingles
from blotter.llm.components import connected_components
from blotter.llm.tables import ROW_KEY_SCHEMA, deduplicate_by_key, row_key, store
from blotter.llm.texts import (
    RaggedArray,
    digest_ranges,
    flatten,
    run_starts,
    rebatch_by_size,
    rebatch_by_group,
)

# Approximate maximum number of documents per tile, however short they are.
TILE_DOCUMENTS = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With 40 bands of 4 slots, a pair at exactly 75% similarity is missed about once in four million.
    ``tile_shingles`` limits memory per task and does not affect which candidates are tested.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 40
    band_slots: int = 4
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.n_bands, self.band_slots, self.tile_shingles)
        if min(sizes) < 1 or not 1 <= self.percent <= 100:
            raise ValueError("sizes must be positive, and percent from 1 to 100")


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag of each row.

    A document's shingles are its distinct runs of ``shingle_words`` words, split on ASCII whitespace
    with A to Z lowercased. Shorter documents have one shingle. Those without words have none and
    match nothing. The smallest id in each connected component identifies the group and is kept.

    Rows with the same id are one node of the graph. A row with a null id matches nothing: its
    ``component_id`` is null and it is kept. Other columns are dropped.
    """
    return _assign_groups(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each group's representative document unchanged, deduplicated by id and text."""
    dropped_keys = store(
        _assign_groups(docs, similarity).filter("NOT kept").select("key")
    )
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    # Dropped keys get a null tombstone row, which sorts first. A join would shuffle all texts again.
    with_tombstones = rows.unionByName(dropped_keys, allowMissingColumns=True)
    return deduplicate_by_key(with_tombstones).filter("row IS NOT NULL").select("row.*")


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key().alias("key"), "text")
    schema = f"key {ROW_KEY_SCHEMA}, n_shingles long, digest binary, bands array<long>"
    signatures = store(
        texts.mapInArrow(partial(_compute_signatures, similarity), schema)
    )
    eligible = signatures.select("key.doc_id", "*").filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    )
    distinct_sets = store(
        eligible.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("last_id"),
            *[F.first(name).alias(name) for name in ("n_shingles", "bands")],
        )
    )
    representatives = distinct_sets.filter("doc_id < last_id").selectExpr(
        "digest", "doc_id AS b"
    )
    exact_edges = (
        eligible.selectExpr("digest", "doc_id AS a")
        .join(representatives, "digest")
        .filter("a != b")
    )
    roots = _merge_verified_components(
        distinct_sets,
        exact_edges.drop("digest"),
        texts.select("key.*", "text"),
        similarity,
    )
    doc_id = F.col("key.doc_id")
    component = F.coalesce("root", doc_id).alias("component_id")
    with_roots = signatures.join(roots, doc_id == F.col("node"), "left")
    return with_roots.select(
        "key", "n_shingles", component, doc_id.eqNullSafe(component).alias("kept")
    )


def _merge_verified_components(
    distinct_sets: DataFrame,
    known_edges: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute connected components over the known edges and all verified candidate edges."""
    members = _candidate_neighbourhoods(distinct_sets)
    texts = store(
        texts.join(members, "doc_id", "semi").dropDuplicates(["doc_id", "tag"])
    )
    n_tiles = _required_tile_count(similarity).alias("n_lanes")
    oversized = store(members.groupBy("pivot").agg(n_tiles).filter("n_lanes > 1"))
    # Replicate the pivot to every tile of its neighbourhood, so close duplicates merge in one pass.
    salts = F.when(F.expr("doc_id = pivot"), _all_salts("n_lanes")).otherwise(
        _hashed_salt("n_lanes")
    )
    with_tile_counts = members.join(oversized, "pivot", "left").fillna(1, "n_lanes")
    tiles = with_tile_counts.select("*", F.explode(salts).alias("lane"))
    tiles = tiles.select(F.xxhash64("pivot", "lane").alias("tile"), "doc_id")
    roots = connected_components(
        known_edges.unionByName(_verify_candidates(tiles, texts, similarity))
    )
    if oversized.isEmpty():
        return roots
    unresolved = _find_unresolved_members(
        members.join(oversized, "pivot", "semi"), roots, texts, similarity
    )
    edges = _verify_candidates(
        _build_cross_tiles(unresolved, similarity), texts, similarity
    )
    return connected_components(roots.toDF("a", "b").unionByName(edges))


def _candidate_neighbourhoods(distinct_sets: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every document in its buckets, including itself."""
    entries = distinct_sets.select(
        F.explode("bands").alias("bucket"), "doc_id", "n_shingles"
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n_members")
    )
    pivots = store(buckets.filter("n_members > 1").select("bucket", "pivot"))
    return store(
        entries.join(pivots, "bucket")
        .select("pivot", "doc_id", "n_shingles")
        .distinct()
    )


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match another component, each with its ``root``.

    A match requires enough shingles that also occur in other components. This prunes most members
    of an oversized neighbourhood that only shares a passage, and distant variants of a common text.
    """
    members = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = store(members.withColumn("root", F.coalesce("root", "doc_id")))
    member_texts = texts.join(members.select("doc_id", "root").distinct(), "doc_id")
    schema = "doc_id long, root long, shingles array<long>"
    doc_shingles = member_texts.mapInArrow(
        partial(_extract_shingles, similarity), schema
    )
    doc_shingles = store(doc_shingles).select(
        "doc_id", "root", F.explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).alias("contested")
    )
    shared_shingles = store(shingle_flags.filter("contested").select("shingle"))
    shared_counts = (
        doc_shingles.join(shared_shingles, "shingle", "semi").groupBy("doc_id").count()
    )
    min_sizes = store(
        members.groupBy("pivot").agg(F.min("n_shingles").alias("smallest"))
    )
    max_overlap = F.col("count")
    size = F.col("n_shingles")
    union_size = size + F.greatest("smallest", max_overlap) - max_overlap
    with_bounds = members.join(min_sizes, "pivot").join(shared_counts, "doc_id")
    return store(
        with_bounds.filter(100 * max_overlap >= similarity.percent * union_size).select(
            *members.columns
        )
    )


def _build_cross_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles pairing each member outside the largest component with its whole neighbourhood."""
    component_loads = members.groupBy("pivot", "root").agg(
        _shingle_load(similarity).alias("load")
    )
    total_load = F.sum("load")
    max_load = F.max("load")
    grids = component_loads.groupBy("pivot").agg(
        F.max(F.struct("load", "root"))["root"].alias("main"),
        F.ceil((total_load - max_load) / similarity.tile_shingles).alias("n_rows"),
        F.ceil(total_load / similarity.tile_shingles).alias("n_columns"),
    )
    members = store(members.join(store(grids.filter("n_rows > 0")), "pivot"))

    def assign_tiles(df: DataFrame, rows: Column, columns: Column) -> DataFrame:
        cells = df.withColumn("row", F.explode(rows)).withColumn(
            "column", F.explode(columns)
        )
        return cells.select(
            F.xxhash64("pivot", "row", "column").alias("tile"), "doc_id"
        )

    minority_tiles = assign_tiles(
        members.filter("root != main"), _hashed_salt("n_rows"), _all_salts("n_columns")
    )
    return minority_tiles.union(
        assign_tiles(members, _all_salts("n_rows"), _hashed_salt("n_columns"))
    ).distinct()


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tile_texts = tiles.join(texts, "doc_id").select("tile", "doc_id", "text")
    sorted_tiles = tile_texts.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return sorted_tiles.mapInArrow(
        partial(_find_edges_in_tiles, similarity), "a long, b long"
    )


def _shingle_load(similarity: SimilarityConfig) -> Column:
    return F.sum(
        F.greatest("n_shingles", F.lit(similarity.tile_shingles // TILE_DOCUMENTS))
    )


def _required_tile_count(similarity: SimilarityConfig) -> Column:
    return F.ceil(_shingle_load(similarity) / similarity.tile_shingles)


def _hashed_salt(n_salts_col: str) -> Column:
    return F.array(F.pmod(F.xxhash64("pivot", "doc_id"), F.col(n_salts_col)))


def _all_salts(n_salts_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_salts_col) - 1)


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        sets = shingles.hashed_shingle_sets(
            flatten(batch["text"]), similarity.shingle_words
        )
        signatures = shingles.super_minhash(
            sets, similarity.n_bands * similarity.band_slots
        )
        keys = shingles.band_keys(signatures, similarity.n_bands).ravel()
        offsets = np.arange(0, len(keys) + 1, similarity.n_bands, dtype=np.int32)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": np.diff(sets.bounds),
                "digest": digest_ranges(sets.values, sets.bounds[:-1], sets.bounds[1:]),
                "bands": pa.ListArray.from_arrays(offsets, keys),
            }
        )


def _extract_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        sets = shingles.hashed_shingle_sets(
            flatten(batch["text"]), similarity.shingle_words
        )
        shingle_lists = pa.ListArray.from_arrays(
            sets.bounds.astype(np.int32), sets.values.view(np.int64)
        )
        yield batch.select(["doc_id", "root"]).append_column("shingles", shingle_lists)


def _find_edges_in_tiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, "tile", "text"):
        values, bounds = shingles.exact_shingle_sets(
            flatten(tiles["text"]), similarity.shingle_words
        )
        ids, roots = tiles["doc_id"].to_numpy(), []
        for start, end in pairwise([*run_starts(tiles["tile"].to_numpy()), len(ids)]):
            tile_bounds = bounds[start : end + 1]
            sets = RaggedArray(
                values[tile_bounds[0] : tile_bounds[-1]], tile_bounds - tile_bounds[0]
            )
            roots.append(ids[start + shingles.group_similar(sets, similarity.percent)])
        roots = np.concatenate(roots)
        yield pa.record_batch({"a": ids[ids != roots], "b": roots[ids != roots]})
