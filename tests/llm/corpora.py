"""Small test corpora. All words and texts are synthetic."""

import random
import re

from blotter.storage import create_small_df

SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = "ba ko mi tu ser lan vio pé dru gol ne ü ash ri".split()


def words(rng, n):
    """Generate ``n`` synthetic words."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(seed, n_words):
    """Generate synthetic text that is deterministic for a given seed."""
    return " ".join(words(random.Random(seed), n_words))


def replace_random_words(text, rng, n_changes):
    """Return the text after ``n_changes`` random word replacements."""
    tokens = text.split(" ")
    for _ in range(n_changes):
        tokens[rng.randrange(len(tokens))] = words(rng, 1)[0] + "x"
    return " ".join(tokens)


def split_words(text):
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text):
    """Lowercase only the ASCII letters A to Z."""
    return (text or "").encode().lower().decode()


def table(spark, rows, n_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    padded = [(*row, "web")[:3] for row in rows]
    return create_small_df(spark, padded, SCHEMA).repartition(n_partitions)


def make_edge_case_rows(first_id=9_000):
    """Return rows with nulls, blanks, a very long text, duplicates, a shared ID and extreme IDs."""
    duplicate_text = generate_text("twice", 120)
    other_text = generate_text("other", 120)
    return [
        (first_id, None, None),
        (first_id + 1, "", "web"),
        (first_id + 2, " \t\n\r\n", "web"),
        (first_id + 3, "Ünï 😀 code one\x00zero", "books"),
        (first_id + 4, generate_text("long", 200_000), "books"),
        (first_id + 5, duplicate_text, "web"),
        (first_id + 5, duplicate_text, "web"),
        (first_id + 6, other_text, None),
        (first_id + 6, generate_text("third", 80), None),
        (None, other_text, "web"),
        (None, None, None),
        (-(1 << 63), "lowest id", "web"),
        ((1 << 63) - 1, duplicate_text, "web"),
    ]
