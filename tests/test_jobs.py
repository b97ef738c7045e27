"""End-to-end tests for the batch jobs and CLI, from input files to output directories."""

import csv
import json

import pytest

from blotter import cli
from blotter.jobs.batch_sizes import compare_batch_sizes
from blotter.jobs.profile import CHARTS
from blotter.learning.batches import accuracy_by_batch_size
from blotter.learning.corpus import label_code
from blotter.learning.models import load_model, predict
from blotter.operators.evaluation import confusion, compute_model_metrics
from blotter.plans import classification, ingestion, profiling
from blotter.plans.catalog import named_queries
from blotter.schema import FIELDS, INCIDENT_KEY, MODEL_NAMES
from blotter.sources.score_sheets import read_score_sheets, unpivot_score_sheets
from blotter.sources.tables import read_incidents
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def export_folder(tiny_dir, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for line in sorted(
        read_rows(tiny_dir, "export_lines"), key=lambda line: line["line_id"]
    ):
        with (export_dir / line["file_name"].replace("/", "_")).open("a") as file:
            print(line["raw_line"] or "", file=file)
    return export_dir


def test_profile_from_csv_files(spark, run, tiny_dir, export_folder, output):
    run("profile", export_folder, output)
    charts = spark.read.parquet(*[f"{output}/charts/{chart}" for chart in CHARTS])
    assert_same_rows(
        collect_dicts(charts), collect_dicts(profiling.dataset_profile(spark, tiny_dir))
    )

    incidents = ingestion.csv_ingest(spark, tiny_dir)
    expected_preview = (
        incidents.orderBy("line_id").limit(5).drop("line_id", "file_name")
    )
    table_names = ("preview", "shape", "rejects")
    tables = {name: spark.read.parquet(f"{output}/{name}") for name in table_names}
    assert collect_sorted_tuples(
        tables["preview"].drop("line_id", "file_name")
    ) == collect_sorted_tuples(expected_preview)
    assert collect_sorted_tuples(tables["shape"]) == [(incidents.count(), 9)]
    assert tables["rejects"].count() == ingestion.csv_rejects(spark, tiny_dir).count()
    coordinate_stats = spark.read.parquet(f"{output}/coordinates").select(
        "column_name", "n"
    )
    assert collect_sorted_tuples(coordinate_stats) == [
        (name, incidents.select(name).dropna().count()) for name in "xy"
    ]


def test_ingest_overwrites_previous_load(
    spark, run, tiny_dir, awkward_dir, export_folder, output
):
    ingestion.csv_ingest(spark, awkward_dir, output)
    run("ingest", export_folder, output)
    expected = ingestion.csv_ingest(spark, tiny_dir).count()
    assert spark.read.parquet(f"{output}/incidents").count() == expected


def test_comparison_from_csv_files(spark, run, tiny_dir, tmp_path, output):
    for sheet in read_rows(tiny_dir, "score_sheets"):
        (tmp_path / f"{sheet['sheet_id']}.csv").write_bytes(
            (sheet["csv_text"] or "").encode()
        )
    run("compare", tmp_path / "*.csv", output)
    expected = ingestion.metric_comparison(spark, tiny_dir).filter("metric = 'recall'")
    actual = spark.read.parquet(f"{output}/scores/metric=recall")
    assert collect_sorted_tuples(actual.drop("sheet_id")) == collect_sorted_tuples(
        expected.drop("sheet_id", "metric")
    )


def test_report_metrics_match_saved_models(spark, run, corpus, tiny_dir, output):
    run("train", f"{tiny_dir}/incidents.parquet", output)
    report = collect_dicts(spark.read.parquet(f"{output}/report"))
    assert [row["model_name"] for row in report] == list(MODEL_NAMES)
    for row in report:
        predictions = predict(
            load_model(output, row.pop("model_name")), corpus.held_out
        )
        codes = predictions.select(label_code(corpus.labels), "predicted_code")
        metrics = compute_model_metrics(confusion(codes))
        assert (row.pop("n_train"), row.pop("n_test")) == (
            corpus.n_train,
            corpus.n_test,
        )
        assert_same_rows([row], collect_dicts(metrics.select(*row)))
        assert row["accuracy"] > 0.5

    run("label", f"{tiny_dir}/incidents.parquet", output, output, "--model", "rf")
    suggestions = spark.read.parquet(f"{output}/suggestions").dropna()
    assert suggestions.count() == read_incidents(spark, tiny_dir).count()


def test_training_raises_on_empty_vocabulary(spark, bare_dir):
    with pytest.raises(ValueError, match="nothing can be learned"):
        classification.train_and_report(spark, bare_dir)


def test_batch_size_runs_cover_all_reports_and_write_score_sheet(
    spark, tiny_dir, corpus, output
):
    incidents = read_incidents(spark, tiny_dir)
    batch_sizes = [700, 5_000]
    runs = compare_batch_sizes(incidents, INCIDENT_KEY, output, batch_sizes)
    assert collect_sorted_tuples(runs.select("run_no", "model_name", "n_test")) == [
        (run_no, name, corpus.n_test) for run_no in (1, 2) for name in MODEL_NAMES
    ]
    columns = ["batch_size", "n_batches", "accuracy"]
    assert_same_rows(
        collect_dicts(runs.filter("model_name = 'nb'").select(columns)),
        collect_dicts(
            accuracy_by_batch_size(incidents, INCIDENT_KEY, batch_sizes).select(columns)
        ),
    )
    baseline = classification.train_and_report(spark, tiny_dir).selectExpr(
        "model_name", "accuracy", "pair_precision AS precision", "pair_recall AS recall"
    )
    assert_same_rows(
        collect_dicts(runs.filter("run_no = 2").select(baseline.columns)),
        collect_dicts(baseline),
    )

    sheet = unpivot_score_sheets(
        read_score_sheets(spark, f"{output}/score_sheet")
    ).drop("sheet_id")
    expected = runs.unpivot(
        ["run_no", "model_name"], baseline.columns[1:], "metric", "score"
    )
    assert collect_sorted_tuples(sheet) == collect_sorted_tuples(expected)


def test_larger_batches_improve_accuracy_with_constant_job_count(
    spark, small_dir, output
):
    def run_and_count_jobs(job_group, action):
        spark.sparkContext.setJobGroup(job_group, job_group)
        try:
            return action(), len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    incidents = read_incidents(spark, small_dir)
    runs, n_jobs_multi_size = run_and_count_jobs(
        "many", lambda: classification.batch_size_experiment(spark, small_dir)
    )
    _, n_jobs_single_size = run_and_count_jobs(
        "one", lambda: compare_batch_sizes(incidents, INCIDENT_KEY, output, [25_000])
    )
    assert n_jobs_multi_size == n_jobs_single_size
    columns = ["batch_size", "n_batches", "n_test", "accuracy"]
    nb_rows = collect_sorted_tuples(
        classification.nb_batch_size_study(spark, small_dir).select(columns)
    )
    assert set(nb_rows) < set(
        collect_sorted_tuples(runs.filter("model_name = 'nb'").select(columns))
    )
    lr_curve = collect_sorted_tuples(
        runs.filter("model_name = 'lr'").select("batch_size", "accuracy")
    )
    assert lr_curve[0][0] == 1_000 and lr_curve[0][1] + 0.02 < lr_curve[-1][1]


def test_replay_command(spark, run, tiny_dir, export_folder, output):
    run("replay", export_folder, output, "--records", 50)
    replayed = ingestion.decode_envelopes(spark, output).select(*FIELDS.values())
    assert collect_sorted_tuples(replayed) == collect_sorted_tuples(
        ingestion.csv_ingest(spark, tiny_dir).select(replayed.columns)
    )


def test_batch_size_experiment_handles_empty_input(spark, empty_dir):
    assert classification.batch_size_experiment(spark, empty_dir).isEmpty()


def test_cluster_command(spark, run, tiny_dir, output):
    run("cluster", f"{tiny_dir}/incidents.parquet", output, "--k", 4)
    assert spark.read.parquet(f"{output}/cluster_sizes").count() == 4
    assert "address" in spark.read.parquet(f"{output}/tagged").columns


def test_query_and_list_commands(spark, run, tiny_dir, output, capsys):
    run("query", "table_shape", tiny_dir, "--output", output)
    n_incidents = len(read_rows(tiny_dir, "incidents"))
    assert collect_sorted_tuples(spark.read.parquet(f"{output}/result")) == [
        (n_incidents, 10)
    ]
    capsys.readouterr()
    run("list")
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(named_queries())


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("ingest", "incidents"),
        ("counts", "counts"),
        ("centres", "centres"),
        ("score-log", "score_log"),
    ],
)
def test_stream_command(spark, run, tiny_dir, output, job, table):
    run("stream", job, tiny_dir, output, "--remember", "1 hour")
    assert not spark.read.parquet(f"{output}/{table}").isEmpty()
