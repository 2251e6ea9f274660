"""End-to-end CLI tests, from CSV ingestion to model serving."""

import random
from datetime import date, timedelta

import pytest

from lagwood import cli
from lagwood.models.forest import Forest
from tests.support import assert_same_table, to_sorted_tuples


def test_help_lists_all_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
    assert "first 80%" in " ".join(help_text.split())


def test_import_train_serve_stream_and_review(spark, odd_data, tmp_path):
    rng = random.Random(0)
    days = [date(2020, 1, 1) + timedelta(days=k) for k in range(105)]
    for name, header in [("signal", "Data"), ("price", "Price")]:
        lines = [f"{day:%d/%m/%Y},{rng.uniform(1, 9):.2f}" for day in reversed(days)]
        (tmp_path / f"{name}.csv").write_text("\n".join([f"Date,{header}", *lines]))

    def run_cli(command):
        cli.main(command.format(tmp=tmp_path).split())

    run_cli(
        "import_csv_feeds --data-dir {tmp}/data --signal-csv {tmp}/signal.csv "
        "--price-csv {tmp}/price.csv"
    )
    run_cli(
        "train_evaluate --data-dir {tmp}/data --output-dir {tmp}/out "
        "--n-trees 7 --no-target-transform --features change_prev,lag_1"
    )
    forest = Forest.load(spark, f"{tmp_path}/out/base/model")
    assert (forest.features, forest.target_transform) == (
        ("change_prev", "lag_1"),
        False,
    )
    assert forest.nodes.where("node_no = 0").count() == 7
    assert spark.read.parquet(f"{tmp_path}/out/results/train_evaluate").count() == 20
    assert spark.read.json(f"{tmp_path}/out/base/metrics").first().n_samples == 100
    run_cli(
        f"serve_saved_model --data-dir {odd_data} "
        "--model-dir {tmp}/out/base/model --output-dir {tmp}/out"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/responses")
        .where("status = 'scored'")
        .count()
        > 0
    )

    run_cli(
        f"score_stream --data-dir {odd_data} "
        "--model-dir {tmp}/out/base/model --output-dir {tmp}/live"
    )
    batch_df = spark.read.parquet(f"{tmp_path}/out/results/serve_saved_model")
    streamed_df = spark.read.parquet(f"{tmp_path}/live/responses")
    assert_same_table(streamed_df.select(batch_df.columns), batch_df)
    run_cli(
        "next_change_forecast --data-dir {tmp}/data --model-dir {tmp}/out/base/model"
    )
    run_cli("review_training_folder --data-dir {tmp}/out --output-dir {tmp}/out")
    review_df = spark.read.parquet(f"{tmp_path}/out/results/review_training_folder")
    assert to_sorted_tuples(
        review_df.selectExpr("feature_set", "status", "n_test", "size(absent)")
    ) == [
        ("base", "ok", 20, 0),
        ("extended", "absent", None, 7),
    ]


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="gap_fill: .*signal_readings.parquet"):
        cli.main(["gap_fill", "--data-dir", str(tmp_path)])


@pytest.mark.usefixtures("spark")
def test_score_batch_fails_when_requests_lack_extended_features(odd_data):
    with pytest.raises(SystemExit, match="also needs lag_2, lag_3"):
        cli.main(["score_batch", "--data-dir", odd_data, "--model-name", "extended"])


@pytest.mark.usefixtures("spark")
def test_failed_import_creates_no_table(tmp_path):
    (tmp_path / "both.csv").write_text("Date,Data,Price\n2024-01-01,1,cheap\n")
    csv_args = [
        "--signal-csv",
        f"{tmp_path}/both.csv",
        "--price-csv",
        f"{tmp_path}/both.csv",
    ]
    with pytest.raises(SystemExit, match="Price is not a number: cheap"):
        cli.main(["import_csv_feeds", "--data-dir", f"{tmp_path}/data", *csv_args])
    assert not (tmp_path / "data").exists()
