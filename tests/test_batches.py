"""Batches are learned where the sort leaves them. The reports are made up for the test."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import batched

import pytest

from blotter.learning.batches import accuracy_by_batch_size
from blotter.schema import INCIDENT_KEY
from blotter.sources.tables import read_incidents
from tests.support import add_parquet_file, collect_sorted_tuples

WORDS = ["car", "key", "card", "door", "fire", "the"]


def make_report(report_id):
    rng = random.Random(str(report_id))
    category = rng.choice(["THEFT", "THEFT", "theft", "FRAUD", "", None])
    text = " ".join(rng.choices(WORDS[len(category or "") // 2 :], k=rng.randint(0, 4)))
    descript = None if rng.random() < 0.1 else text
    return {"incident_id": report_id, "category": category, "descript": descript}


def write_unordered_incidents(spark, data_dir, ids):
    rows = [
        make_report(report_id) for report_id in random.Random(1).sample(ids, len(ids))
    ]
    for offset in range(3):
        add_parquet_file(data_dir, "incidents", rows[offset::3])
    return read_incidents(spark, str(data_dir))


def reference_nb_correctness(ids):
    """Return whether exact-arithmetic naive Bayes gets each test report in a batch correct."""
    train, test = [], []
    for report_id, category, descript in (
        make_report(incident_id).values() for incident_id in ids
    ):
        digest = hashlib.md5(
            b"100" if report_id is None else b"100:%d" % report_id
        ).hexdigest()
        if category is not None:
            words = [word for word in (descript or "").split() if word != "the"]
            (train if int(digest[:8], 16) % 100 < 70 else test).append(
                (category, words)
            )
    vocabulary = {
        term for term in WORDS if sum(term in words for _, words in train) >= 5
    }
    term_counts = Counter(
        (category, word) for category, words in train for word in words
    )
    class_counts = Counter(category for category, _ in train)

    def posterior_sort_key(category, words):
        smoothed_total = sum(term_counts[category, term] + 1 for term in vocabulary)
        likelihoods = [
            Fraction(term_counts[category, word] + 1, smoothed_total)
            for word in words
            if word in vocabulary
        ]
        return (
            -math.prod(likelihoods) * (class_counts[category] + 1),
            -class_counts[category],
            category,
        )

    return [
        category
        == min(
            class_counts,
            key=lambda label: posterior_sort_key(label, words),
            default=None,
        )
        for category, words in test
    ]


def rows_shuffled(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return rows_shuffled(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return rows_shuffled(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = (plan.children().apply(n) for n in range(plan.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(rows_shuffled, children)
    )


@pytest.fixture
def small_chunks(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_few_reports_are_reshuffled_after_row_numbering(spark, tmp_path):
    n_reports = 1_000 * spark.sparkContext.defaultParallelism
    reports_df = write_unordered_incidents(spark, tmp_path, range(n_reports))
    accuracy_df = accuracy_by_batch_size(reports_df, INCIDENT_KEY, [50, 100])
    accuracy_df.collect()
    assert (
        0
        < rows_shuffled(accuracy_df._jdf.queryExecution().executedPlan())
        < n_reports / 5
    )


@pytest.mark.parametrize(
    "ids",
    [
        range(2_003),
        [None, None, *range(700), *range(700)],
        [*range(900), *[400] * 900],
        [3],
        [],
    ],
    ids=["unique", "null and twice", "one id in half the rows", "one row", "no rows"],
)
def test_results_are_independent_of_partition_and_arrow_batch_boundaries(
    spark, small_chunks, tmp_path, ids
):
    reports_df = write_unordered_incidents(spark, tmp_path, ids)
    batch_sizes = [30, 60, 70, 1_000]
    sorted_ids = sorted(ids, key=lambda x: -1 if x is None else x)
    expected = []
    for size in batch_sizes:
        correctness = [
            reference_nb_correctness(batch) for batch in batched(sorted_ids, size)
        ]
        expected.append(
            (
                size,
                len(correctness),
                sum(map(len, correctness)),
                sum(map(sum, correctness)),
            )
        )
    assert (
        collect_sorted_tuples(
            accuracy_by_batch_size(reports_df, INCIDENT_KEY, batch_sizes).drop(
                "accuracy"
            )
        )
        == expected
    )
