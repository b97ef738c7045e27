"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), as column expressions.

Every n-gram of ``gram`` tokens is hashed, and the minimum of each window of ``window`` consecutive
hashes is selected. Two texts that share ``gram + window - 1`` consecutive tokens are guaranteed to
share a selected hash, whose positions locate the match. Matches shorter than ``gram`` are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.spans import let

# Up to 24 letters or digits of a space-delimited script, or a single character of any other script.
TOKEN_PATTERN = (
    r"[a-z0-9\x{C0}-\x{DFF}\x{1D00}-\x{1FFF}]{1,24}|[^\x00-\xBF\x{2000}-\x{206F}]"
)
FINGERPRINT_SCHEMA = "array<struct<position: int, hash: bigint>>"
# F.aggregate copies its array on every append, so restart the rolling hash after this many n-grams.
_ROLL = 16


@dataclass(frozen=True)
class WinnowingConfig:
    """The n-gram size in tokens and the window size in n-grams."""

    gram: int = 5
    window: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.gram < 64 or self.window < 1:
            raise ValueError(
                "a gram has 1 to 63 tokens, and a window at least one gram"
            )


def with_fingerprints(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add a ``fingerprint`` column. It depends only on the text, so ids may be null."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), config))


def fingerprint(text: Column, config: WinnowingConfig = WinnowingConfig()) -> Column:
    """Return the first-token ``position`` and the ``hash`` of each selected n-gram, in order.

    Case, whitespace and punctuation are ignored. Ties within a window go to the rightmost hash.
    A text shorter than an n-gram or a window is treated as a single n-gram or window. A text that
    is null or has no tokens yields an empty fingerprint.
    """

    def select_entries(hashes: Column) -> Column:
        return F.transform(
            select_minima(hashes, config.window),
            lambda pos: F.struct(pos.alias("position"), hashes[pos].alias("hash")),
        )

    def fingerprint_tokens(token_hashes: Column) -> Column:
        entries = F.when(
            F.size(token_hashes) > 0,
            let(rolling_hashes(token_hashes, config.gram), select_entries),
        )
        return entries.otherwise(F.array().cast(FINGERPRINT_SCHEMA))

    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return let(F.transform(tokens, lambda token: F.xxhash64(token)), fingerprint_tokens)


def rolling_hashes(token_hashes: Column, ngram_size: int) -> Column:
    """Compute the cyclic polynomial hash of each n-gram in a non-empty array of 64-bit hashes.

    Each step rotates the hash by one bit, removes the oldest token hash and adds the next one.
    """
    last_start = F.greatest(F.size(token_hashes) - ngram_size, F.lit(0))

    def append_next_hash(acc: Column, pos: Column) -> Column:
        partial_hash = _rotate_left(F.element_at(acc, -1), 1).bitwiseXOR(
            _rotate_left(token_hashes[pos - 1], ngram_size)
        )
        return F.concat(
            acc, F.array(partial_hash.bitwiseXOR(token_hashes[pos + (ngram_size - 1)]))
        )

    def hash_chunk(start: Column) -> Column:
        first_ngram = F.sequence(
            start, F.least(start + ngram_size, F.size(token_hashes)) - 1
        )
        zero = F.lit(0).cast("long")
        end = F.least(start + (_ROLL - 1), last_start)
        initial = F.array(
            F.aggregate(
                first_ngram,
                zero,
                lambda acc, i: _rotate_left(acc, 1).bitwiseXOR(token_hashes[i]),
            )
        )
        hashes = F.aggregate(F.sequence(start + 1, end), initial, append_next_hash)
        return F.when(start < end, hashes).otherwise(initial)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), last_start, F.lit(_ROLL)), hash_chunk)
    )


def select_minima(hashes: Column, window_size: int) -> Column:
    """Return the distinct positions of each window's rightmost minimum in a non-empty hash array.

    A window's minimum is the smaller of the minima of its halves, so the width doubles each pass.
    """

    def widen_windows(argmins: Column, step: int) -> Column:
        def pick_argmin(left: Column, right: Column) -> Column:
            return F.when(hashes[right] <= hashes[left], right).otherwise(left)

        shift = F.least(F.lit(step), F.size(argmins) - 1)
        n_windows = F.size(argmins) - shift
        return F.zip_with(
            F.slice(argmins, 1, n_windows),
            F.slice(argmins, shift + 1, n_windows),
            pick_argmin,
        )

    argmins, width = F.sequence(F.lit(0), F.size(hashes) - 1), 1
    while step := min(width, window_size - width):
        argmins = let(
            argmins, lambda prev_argmins, step=step: widen_windows(prev_argmins, step)
        )
        width += step
    return F.array_distinct(argmins)


def jaccard_similarity(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection = F.array_intersect(a["hash"], b["hash"])
    union = F.array_union(a["hash"], b["hash"])
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def fingerprint_matches(a: Column, b: Column) -> Column:
    """Return each shared ``hash`` with its first ``position`` in ``a`` and in ``b`` (``other``)."""

    def tag_side(entries: Column, side: int) -> Column:
        return F.transform(
            entries,
            lambda entry: F.struct(entry["hash"], F.lit(side), entry["position"]),
        ).cast("array<struct<hash: bigint, side: int, position: int>>")

    def find_matches(unique_entries: Column) -> Column:
        def match_next(entry: Column, i: Column) -> Column:
            next_entry = F.get(unique_entries, i + 1)
            matched = entry.dropFields("side").withField(
                "other", next_entry["position"]
            )
            return F.when(next_entry["hash"] == entry["hash"], matched)

        return F.array_compact(F.transform(unique_entries, match_next))

    def deduplicate(entries: Column) -> Column:
        def is_first(entry: Column, i: Column) -> Column:
            prev = F.get(entries, i - 1)
            return (
                (i == 0)
                | (prev["hash"] != entry["hash"])
                | (prev["side"] != entry["side"])
            )

        return F.filter(entries, is_first)

    return let(
        let(F.sort_array(F.concat(tag_side(a, 0), tag_side(b, 1))), deduplicate),
        find_matches,
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries with hexadecimal hashes."""
    formatted = F.transform(
        entries, lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"]))
    )
    return F.array_join(formatted, " ")


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
