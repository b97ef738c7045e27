"""Remove exact and near-duplicate lines using a segment-partition edit distance join.

1. Exact duplicates are found by digest, and only the first occurrence enters the join.
2. Every line indexes its segments and probes those of other lines, using hashes only. The few lines
   that collide with another become candidates, and only their text is carried forward.
3. A segment shared by many candidates is not selective, so those lines are bucketed by projection
   keys instead.
4. Each line is compared with the earliest lines in its buckets, in growing batches, until it
   matches or the buckets are exhausted. This avoids generating all pairs in a large cluster.

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import edit_distance
from blotter.llm.spans import let
from blotter.llm.tables import row_key, store, text_or_empty, join_findings
from blotter.operators.ranking import with_rank

REMOVALS_SCHEMA = (
    "array<struct<line_no: int, like_doc_id: bigint, like_line_no: int, distance: int>>"
)
_DIGEST_COLS = ["hash", "second_hash"]


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if equal, or within edit distance ``edits`` and both ``min_length`` or longer.

    A bucket with more than ``bucket_lines`` lines is treated as hot, and the search grows by the
    same factor each round. This bounds the work per step without affecting which lines are removed.
    """

    edits: int = 2
    min_length: int = 10
    bucket_lines: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 <= self.edits <= 30
            or self.min_length <= self.edits
            or self.bucket_lines < 2
        ):
            raise ValueError(
                "edits must be 0 to 30 and below min_length, and bucket_lines over 1"
            )


def remove_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Add ``n_lines``, the ``removed`` lines, their count ``n_removed``, and ``kept_text``.

    Text is split on line feeds, so an empty text has one line. A line is removed if it matches an
    earlier input line, in the same document or one with a smaller id. Blank lines are always kept.
    Each removal records its zero-based ``line_no``, one earlier match, and their edit ``distance``.

    Duplicate rows count as one document and get the same result. Different texts with the same id
    are ordered by hash. Rows with a null id are excluded from matching and keep all their lines.
    """
    lines = _explode_lines(docs)
    matches = _find_exact_duplicates(lines).unionByName(
        _find_near_duplicates(_find_candidates(lines, config), config)
    )
    removal = F.struct("place.line_no", "like.key.doc_id", "like.line_no", "distance")
    removals = (
        F.sort_array(F.collect_set(removal)).cast(REMOVALS_SCHEMA).alias("removed")
    )
    findings = store(matches.groupBy(F.col("place.key").alias("key")).agg(removals))

    def build_result(finding: Column) -> Column:
        removed = F.coalesce(finding["removed"], F.array().cast(REMOVALS_SCHEMA))
        return let(
            F.split(text_or_empty(), "\n"),
            lambda doc_lines: F.struct(
                F.size(doc_lines).cast("long").alias("n_lines"),
                removed.alias("removed"),
                F.size(removed).cast("long").alias("n_removed"),
                F.array_join(
                    _drop_positions(doc_lines, removed["line_no"]), "\n"
                ).alias("kept_text"),
            ),
        )

    return join_findings(docs, findings, build_result)


def _drop_positions(values: Column, positions: Column) -> Column:
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size(values) - 1), positions)
    return F.transform(kept_positions, lambda i: values[i])


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return a row per non-blank ``line`` with its position (``place``), ``length`` and digest."""
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        row_key().alias("key"), "text"
    )
    lines = keyed_docs.select("key", exploded).filter(
        F.btrim("line", F.lit(" \t\v\f\r")) != ""
    )
    return lines.select(
        F.struct("key", "line_no").alias("place"),
        "line",
        F.length("line").alias("length"),
        *[
            F.xxhash64(F.lit(seed), "line").alias(name)
            for seed, name in enumerate(_DIGEST_COLS)
        ],
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Match each exact duplicate line (``place``) to its first occurrence (``like``)."""
    occurrences = store(lines.select(*_DIGEST_COLS, "place"))
    first_occurrences = occurrences.groupBy(*_DIGEST_COLS).agg(
        F.min("place").alias("like"), F.count("*").alias("n")
    )
    repeated_digests = store(first_occurrences.filter("n > 1"))
    duplicates = occurrences.join(repeated_digests, _DIGEST_COLS).filter(
        F.col("place") != F.col("like")
    )
    return duplicates.select("place", "like", F.lit(0).alias("distance"))


def _find_candidates(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the first occurrence of each line on either side of a segment match with another."""
    lines = lines.filter(F.col("length") >= config.min_length)
    key_args = F.col("line"), F.col("length"), config.edits
    index = lines.select(
        "hash", F.explode(edit_distance.segment_keys(*key_args)).alias("bucket")
    )
    # Lines that share a bucket find each other by probing, so only singleton buckets need a hash.
    singleton_hash = F.when(F.min("hash") == F.max("hash"), F.min("hash")).alias("lone")
    buckets = store(index.groupBy("bucket").agg(singleton_hash))
    keys = edit_distance.probe_keys(*key_args, longer_too=False)
    probes = lines.select("hash", F.explode(keys).alias("bucket"))
    collisions = probes.join(buckets, "bucket").filter("lone IS NULL OR lone != hash")
    candidate_hashes = store(
        collisions.select(F.explode(F.array("hash", "lone")).alias("hash")).distinct()
    )
    # Grouping by the join key would stop Spark from splitting partitions skewed by a common line.
    grouped = lines.join(candidate_hashes, "hash", "semi").groupBy("line", "length")
    first_occurrences = grouped.agg(F.min("place").alias("place"))
    parities = edit_distance.parities(F.col("line")).alias("parities")
    return store(first_occurrences.select("place", "line", "length", parities))


def _find_near_duplicates(candidates: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Match candidates (``place``) to an earlier near-duplicate (``like``), with ``distance``."""
    index, probes = _assign_buckets(candidates, config)
    index = with_rank(index, ["place"], "rank", by=["bucket"])
    index = store(
        index.select(
            "bucket", "rank", F.struct("place", "length", "parities").alias("to")
        )
    )
    is_earlier = F.col("to.place") < F.col("place")
    passes_prefilter = (F.abs(F.col("length") - F.col("to.length")) <= config.edits) & (
        F.bit_count(F.col("parities").bitwiseXOR(F.col("to.parities")))
        <= 2 * config.edits
    )
    max_rank = index.agg(F.max("rank")).first()[0] or 0
    matches = None
    prev_limit = 0
    rank_limit = config.bucket_lines
    while True:
        index_batch = index.filter(F.col("rank").between(prev_limit + 1, rank_limit))
        pairs = probes.join(index_batch, "bucket").filter(is_earlier & passes_prefilter)
        pairs = pairs.select("place", F.col("to.place").alias("like")).distinct()
        new_matches = store(_verify_pairs(pairs, candidates, config.edits))
        matches = new_matches if matches is None else matches.union(new_matches)
        if rank_limit >= max_rank:
            return matches
        next_entries = index.filter(F.col("rank") == rank_limit + 1)
        pending_probes = (
            probes.join(next_entries, "bucket")
            .filter(is_earlier)
            .select(*probes.columns)
        )
        probes = store(pending_probes.join(new_matches, "place", "anti"))
        prev_limit = rank_limit
        rank_limit = rank_limit * config.bucket_lines


def _assign_buckets(
    candidates: DataFrame, config: LineMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates' index and probe entries. Matching lines always share a bucket."""
    key_args = F.col("line"), F.col("length"), config.edits

    def explode_keys(lines: DataFrame, keys: Column) -> DataFrame:
        return lines.select(
            F.explode(keys).alias("bucket"), "place", "length", "parities"
        )

    index = explode_keys(candidates, edit_distance.segment_keys(*key_args))
    probes = explode_keys(
        candidates, edit_distance.probe_keys(*key_args, longer_too=True)
    )
    hot_buckets = store(
        index.groupBy("bucket").count().filter(F.col("count") > config.bucket_lines)
    )
    # A line also probes its own buckets, so this finds both sides of every pair in a hot bucket.
    hot_candidates = candidates.join(
        probes.join(hot_buckets, "bucket", "semi"), "place", "semi"
    )
    keys = edit_distance.projection_keys(F.col("line"), config.edits)
    projected = explode_keys(
        store(hot_candidates.withColumn("keys", keys).drop("line")), F.col("keys")
    )
    index, probes = (
        side.join(hot_buckets, "bucket", "anti") for side in (index, probes)
    )
    return store(index.union(projected)), probes.union(projected)


def _verify_pairs(pairs: DataFrame, candidates: DataFrame, max_edits: int) -> DataFrame:
    """For each ``place``, return the earliest paired line within ``max_edits``, if there is one."""
    other_lines = candidates.select(
        F.col("place").alias("like"), F.col("line").alias("other")
    )
    pairs_with_text = pairs.join(other_lines, "like").join(
        candidates.select("place", "line"), "place"
    )
    distance = edit_distance.bounded_distance(F.col("line"), F.col("other"), max_edits)
    match = let(
        distance, lambda d: F.when(d.isNotNull(), F.struct("like", d.alias("distance")))
    )
    earliest_matches = pairs_with_text.groupBy("place").agg(F.min(match).alias("match"))
    return earliest_matches.filter("match IS NOT NULL").select("place", "match.*")
