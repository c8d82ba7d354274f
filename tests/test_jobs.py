"""Tests for job outputs and for job behavior on failure or rerun."""

import json
import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lintel import cli
from lintel.features.stage import load_stage, save_stage
from lintel.jobs import churn, preparation
from lintel.jobs.status import report_job_status
from lintel.listings import apply_updates
from lintel.models.boosting import BoostingParams
from lintel.operators.keys import KeyViolation
from lintel.plans import common_sql, profiling_sql
from lintel.sources.inputs import get_table_location, read_source, read_table
from lintel.sources.tables import Table
from lintel.subscribers import build_churn_preprocessor, get_labelled_subscribers
from lintel.workspace import get_checkpoint_dir
from tests.support import (
    assert_same_table,
    get_data_dir,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def source():
    return lambda name: get_table_location(get_data_dir("sf0.001"), name)


@pytest.fixture(scope="module")
def read(spark):
    return lambda name: read_table(spark, get_data_dir("sf0.001"), name)


def test_notifier_error_does_not_fail_job():
    with report_job_status("job", notify=lambda run: 1 / 0) as run:
        pass
    assert str(run) == f"job succeeded (run {run.run_id})"


def test_ingest_reports_status_and_preserves_table_on_failure(
    spark, source, read, folder
):
    runs = []
    ingested_df = preparation.ingest_listings(
        spark, source("flats"), source("buildings"), folder, notify=runs.append
    )
    duplicated_df = read("flats").union(read("flats"))
    with pytest.raises(KeyViolation):
        preparation.ingest_listings(
            spark, duplicated_df, source("buildings"), folder, notify=runs.append
        )
    assert [(run.job, run.succeeded) for run in runs] == [
        ("ingest_listings", True),
        ("ingest_listings", False),
    ]
    assert runs[0].run_id != runs[1].run_id
    assert collect_sorted_tuples(Table(spark, folder).read()) == collect_sorted_tuples(
        ingested_df
    )


def test_jobs_can_be_chained_via_cli(spark, source, folder):
    cli.main(["ingest", source("flats"), source("buildings"), f"{folder}/listings"])
    cli.main(
        ["clean", f"{folder}/listings", f"{folder}/clean", "--price-above", "9000000"]
    )
    cli.main(["export", f"{folder}/clean", f"{folder}/csv", "--keep-order"])
    cli.main(
        [
            "fit-price",
            f"{folder}/csv",
            f"{folder}/model",
            "--rounds",
            "1",
            "--loss",
            "MAE",
        ]
    )
    cli.main(["clean-strict", f"{folder}/listings", f"{folder}/strict"])

    assert (
        Table(spark, f"{folder}/csv").read().agg(F.min("price")).first()[0] > 9_000_000
    )
    model = load_stage(spark, f"{folder}/model")
    assert (model.trees.getNumTrees, model.template.loss) == (1, "MAE")
    assert "id" not in model.features.feature_names()
    basic_dtypes, mid_dtypes = (
        dict(Table(spark, f"{folder}/strict/{name}").read().dtypes)
        for name in ("basic", "mid")
    )
    assert (
        basic_dtypes["studio"],
        mid_dtypes["apartment"],
        "studio" in mid_dtypes,
    ) == ("int", "boolean", False)


def test_every_job_has_cli_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit):
            cli.main([job, "--help"])
        assert f"lintel {job}" in capsys.readouterr().out


def test_explore_cleaning_writes_histogram_and_leaves_no_temp_data(
    spark, source, folder
):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    paths_before = set(checkpoint_dir.glob("lintel-*"))
    preparation.explore_cleaning(
        spark, source("flats"), source("buildings"), folder
    ).collect()
    expected = run_sql(profiling_sql.CLEAN_SIZE_HISTOGRAM, get_data_dir("sf0.001"))
    assert_same_table(
        read_source(spark, folder).drop("column_name").toArrow(), expected
    )
    assert set(checkpoint_dir.glob("lintel-*")) == paths_before


def test_rough_cleaning_writes_applied_outlier_bounds(spark, source, folder):
    cleaned_df = preparation.clean_listings_roughly(
        spark, source("flats"), source("buildings"), folder
    )
    bounds = collect_sorted_tuples(
        read_source(spark, folder), "column_name", "low_fence", "high_fence"
    )
    bounds_predicate = " AND ".join(
        f"{name} BETWEEN '{low}'::DOUBLE AND '{high}'::DOUBLE"
        for name, low, high in bounds
    )
    expected_sql = f"SELECT flat_id FROM {common_sql.build_price_filter_sql('live')} WHERE {bounds_predicate}"
    assert_same_table(
        cleaned_df.select("flat_id").toArrow(),
        run_sql(expected_sql, get_data_dir("sf0.001")),
    )


def test_churn_cross_validation_writes_mean_metrics(spark, source, folder):
    fold_metrics_df = churn.cross_validate_churn_model(
        spark,
        source("users_churn"),
        folder,
        folds=2,
        boosting=BoostingParams(rounds=1, depth=2),
    )
    (summary_path,) = Path(folder).glob("summary/data-*/*.json")
    summary = json.loads(summary_path.read_text())
    means = fold_metrics_df.toPandas().mean().round(2)
    assert (summary["test_f1"], summary["test_roc_auc"]) == (means.f1, means.roc_auc)


def test_new_subscribers_are_encoded_or_quarantined(spark, read, folder):
    train_df = get_labelled_subscribers(read("users_churn"))
    save_stage(
        spark, build_churn_preprocessor(train_df).fit(train_df), f"{folder}/features"
    )
    new_df = read("new_users").withColumn(
        "paperless", when(col("id") % 2 == 0, "Yes").otherwise("Maybe")
    )
    encoded_df = churn.prepare_new_subscribers(
        spark, f"{folder}/features", new_df, f"{folder}/aside"
    )
    quarantined_df = Table(spark, f"{folder}/aside").read()
    assert sorted(
        collect_sorted_tuples(encoded_df.select("id").distinct())
        + collect_sorted_tuples(quarantined_df, "id")
    ) == collect_sorted_tuples(new_df, "id")
    assert set(
        collect_sorted_tuples(
            quarantined_df.where("paperless = 'Maybe'"), "unseen_column"
        )
    ) == {("paperless",)}
