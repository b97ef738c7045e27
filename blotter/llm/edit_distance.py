"""Column expressions for edit-distance joins: blocking keys and bounded Levenshtein distance."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.spans import let

# Number of character classes in a projection key.
_KEPT_CLASSES = 3


def segment_keys(text: Column, length: Column, max_edits: int) -> Column:
    """Return index keys: a hash of each of ``max_edits + 1`` even segments and its position.

    Up to ``max_edits`` edits leave at least one segment intact (Li, Deng, Wang and Feng, 2011).
    """
    return F.array(
        *[
            _segment_key(text, length, max_edits, segment, 0)
            for segment in range(max_edits + 1)
        ]
    )


def probe_keys(
    text: Column, length: Column, max_edits: int, longer_too: bool
) -> Column:
    """Return probe keys that overlap the ``segment_keys`` of every string within ``max_edits``.

    For each possible length of a match, hashes the substrings that could be one of its segments.
    Longer matches are covered only if ``longer_too`` is set. It suffices to try the shifts that
    edits before the segment can cause and edits after it can offset, with at most one edit per
    segment on each side.
    """
    return F.array(
        *[
            _segment_key(text, length - length_diff, max_edits, segment, shift)
            for length_diff in range(-max_edits if longer_too else 0, max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ]
    )


def projection_keys(text: Column, max_edits: int) -> Column:
    """Return keys that overlap for any two strings within ``max_edits``, wherever they differ.

    Characters are partitioned into classes, and an edit affects at most two. Each key hashes the
    string's projections onto three classes. This separates strings that share nearly all segments.
    """
    n_classes = 2 * max_edits + _KEPT_CLASSES

    def hash_by_class(codes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(n_classes - 1)),
            lambda class_id: F.xxhash64(
                class_id, F.filter(codes, lambda code: code % n_classes == class_id)
            ),
        )

    def build_keys(hashes: Column) -> Column:
        subsets = combinations(range(n_classes), _KEPT_CLASSES)
        return F.array(
            *[
                F.xxhash64(*[hashes[class_id] for class_id in subset])
                for subset in subsets
            ]
        )

    return let(
        let(F.transform(F.split(text, ""), lambda char: F.ascii(char)), hash_by_class),
        build_keys,
    )


def parities(text: Column) -> Column:
    """Return a bitmask of the count parity of 64 character classes. An edit flips up to 2 bits."""
    one = F.lit(1).cast("long")
    return F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("long"),
        lambda bits, char: bits.bitwiseXOR(
            F.call_function("shiftleft", one, F.hash(char))
        ),
    )


def bounded_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits``."""

    def compute_distance(pair: Column) -> Column:
        a_chars, b_chars = (
            F.array_remove(F.split(pair[side], ""), "") for side in (0, 1)
        )
        return let(
            a_chars,
            lambda rows: let(
                b_chars,
                lambda columns: _banded_myers_distance(rows, columns, max_edits),
            ),
        )

    # Stripping a common prefix or suffix preserves the distance, as does reversing both strings.
    reversed_pair = F.transform(
        let(F.array(a, b), _strip_common_prefix), lambda text: F.reverse(text)
    )
    return let(let(reversed_pair, _strip_common_prefix), compute_distance)


def _segment_key(
    text: Column, length: Column, max_edits: int, segment: int, shift: int
) -> Column:
    start, end = (
        F.floor(length / (max_edits + 1) * n).cast("int")
        for n in (segment, segment + 1)
    )
    end = length if segment == max_edits else end
    return F.xxhash64(
        length, F.lit(segment), F.substring(text, start + (shift + 1), end - start)
    )


def _strip_common_prefix(pair: Column) -> Column:
    """Strip the common prefix of two strings, finding its length by binary search."""

    def strip(min_length: Column) -> Column:
        def extend_prefix(n: Column, bit: Column) -> Column:
            step = F.call_function("shiftleft", F.lit(1), bit)
            is_match = F.substring(pair[0], n + 1, step) == F.substring(
                pair[1], n + 1, step
            )
            return F.when((step <= min_length - n) & is_match, n + step).otherwise(n)

        bits = F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0))
        return F.aggregate(
            bits,
            F.lit(0),
            extend_prefix,
            lambda n: F.transform(pair, lambda text: F.substr(text, n + 1)),
        )

    return let(F.least(F.length(pair[0]), F.length(pair[1])), strip)


def _banded_myers_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Compute Myers's bit-parallel edit distance of two arrays on a diagonal band (Hyyrö, 2003).

    Bit t represents the cell t - ``max_edits`` below the main diagonal. ``up`` and ``down`` are the
    positive and negative vertical delta vectors (VP and VN). The score tracks the diagonal ending
    in the last cell. It never decreases, so remaining columns are skipped once it exceeds the limit.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    upper_mask = (1 << max_edits) - 1
    length_diff = F.size(rows) - F.size(columns)

    def make_state(position: Column, score: Column, vp: Column, vn: Column) -> Column:
        vectors = vp.cast("long").alias("up"), vn.cast("long").alias("down")
        return F.struct(position.alias("at"), score.alias("score"), *vectors)

    def advance(state: Column, char: Column) -> Column:
        position, score, vp, vn = (
            state[name] for name in ("at", "score", "up", "down")
        )
        match_bits = [
            F.when(F.get(rows, position + (bit - max_edits)) == char, 1 << bit)
            .otherwise(0)
            .cast("long")
            for bit in range(width)
        ]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carried = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carried.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def update_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(F.bitwise_not(d0.bitwiseOR(vp)))
            shifted = F.shiftright(d0, 1)
            next_vp = d0.bitwiseAND(vp).bitwiseOR(F.bitwise_not(shifted.bitwiseOR(hp)))
            cost = 1 - F.getbit(d0, length_diff + max_edits)
            return make_state(
                position + 1,
                score + cost,
                next_vp.bitwiseAND(band_mask),
                shifted.bitwiseAND(hp),
            )

        next_state = let(
            let(reduce(lambda x, y: x.bitwiseOR(y), match_bits), compute_diagonal_zero),
            update_state,
        )
        return F.when(score > max_edits, state).otherwise(next_state)

    initial = make_state(
        F.lit(0), F.abs(length_diff), F.lit(band_mask - upper_mask), F.lit(upper_mask)
    )
    return F.aggregate(
        columns,
        initial,
        advance,
        lambda final: F.when(final.score <= max_edits, final.score),
    )
