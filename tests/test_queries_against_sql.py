"""Check every query that has a SQL equivalent against DuckDB on four datasets."""

from importlib import import_module

import pytest

from blotter.plans.catalog import named_queries
from blotter.session import map_concurrently
from tests.awkward_tables import write_large_vocabulary_incidents
from tests.support import assert_same_rows, collect_dicts, run_sql

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in named_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, subtests, small_dir, awkward_dir, bare_dir, empty_dir, name
):
    query, sql = QUERIES_WITH_SQL[name]
    data_dirs = [small_dir, awkward_dir, bare_dir, empty_dir]
    results = map_concurrently(
        spark, lambda data_dir: collect_dicts(query(spark, data_dir)), data_dirs
    )
    for data_dir, actual in zip(data_dirs, results, strict=True):
        with subtests.test(data_dir):
            assert_same_rows(actual, run_sql(sql, data_dir))


@pytest.mark.parametrize("name", ["vocabulary", "nb_predict", "nb_batch_size_study"])
def test_vocabulary_truncation_matches_reference_sql(spark, tmp_path, name):
    write_large_vocabulary_incidents(tmp_path)
    assert (
        len({row["term"] for row in run_sql(QUERIES_WITH_SQL["nb_model"][1], tmp_path)})
        == 10_000
    )
    query, sql = QUERIES_WITH_SQL[name]
    assert_same_rows(collect_dicts(query(spark, str(tmp_path))), run_sql(sql, tmp_path))
