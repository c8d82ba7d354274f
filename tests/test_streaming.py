"""Tests for streaming jobs that fail mid-batch and restart with additional input."""

from datetime import UTC, date, datetime

import pytest

from lintel import schemas
from lintel.features.preprocessing import Preprocessor
from lintel.features.stage import save_stage
from lintel.jobs.preparation import ingest_listings
from lintel.models.boosting import BoostedRegressor, BoostingParams
from lintel.operators.columns import conform_to_schema
from lintel.session import STATE_STORE_SETTINGS
from lintel.sources.inputs import get_table_location, read_source
from lintel.sources.merging import MergeRule
from lintel.sources.tables import LoadId, Table
from lintel.streaming import batches, flats, snapshots, totals
from tests.support import get_data_dir, fail_before_publishing, collect_sorted_tuples


class StreamHarness:
    """Runs streaming jobs against temporary input and output directories."""

    def __init__(self, spark, frame, folder):
        self.spark, self.frame = spark, frame
        self.inbox = f"{folder}/inbox"
        self.target = f"{folder}/target"

    def run(self, job, updates, *job_args, **job_kwargs):
        """Append ``(update_id, day, flat_id, price)`` input rows and run ``job`` to completion."""
        records = [
            (update_id, datetime(2024, 3, day, tzinfo=UTC), flat_id, price, 1)
            for update_id, day, flat_id, price in updates
        ]
        updates_df = self.frame(
            "update_id int, changed_at timestamp, flat_id int, price int, building_id int",
            records,
        )
        self.deliver(
            job,
            conform_to_schema(updates_df, schemas.FLAT_UPDATES),
            *job_args,
            **job_kwargs,
        )

    def deliver(self, job, df, *job_args, **job_kwargs):
        df.coalesce(1).write.mode("append").parquet(self.inbox)
        stream_df = self.spark.readStream.schema(df.schema).parquet(self.inbox)
        job(stream_df, *job_args, self.target, **job_kwargs).awaitTermination()

    def table(self, name):
        """Read an output table as a regular batch source, independently of the stream."""
        return read_source(self.spark, f"{self.target}/{name}")


@pytest.fixture
def feed(spark, frame, folder):
    return StreamHarness(spark, frame, folder)


@pytest.fixture
def buildings(frame):
    return conform_to_schema(
        frame("id int, build_year int", [(1, 1990)]), schemas.BUILDINGS
    )


@pytest.fixture
def flats_priced(frame):
    return lambda *prices: conform_to_schema(
        frame("id int, price int", list(enumerate(prices))), schemas.FLATS
    )


def test_replays_single_file_in_multiple_batches(spark, folder):
    location = get_table_location(get_data_dir("sf0.001"), "flats")
    batch_sizes = []
    stream_df = batches.replay_as_stream(spark, location, schemas.FLATS)
    batches.start(
        stream_df, folder, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == spark.read.parquet(location).count()
    )


def test_state_store_settings_apply_to_query_without_changing_session(spark, folder):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.shuffle.partitions", "999")
    original_conf = caller_session.conf.getAll
    query_conf = {}

    def capture_conf(batch_df, load_id):
        query_conf.update(batch_df.sparkSession.conf.getAll)

    stream_df = batches.replay_as_stream(
        caller_session,
        get_table_location(get_data_dir("sf0.001"), "flats"),
        schemas.FLATS,
    )
    batches.start_stateful(
        stream_df.dropDuplicates(["id"]), folder, capture_conf
    ).awaitTermination()
    assert STATE_STORE_SETTINGS.items() <= query_conf.items()
    assert (
        int(query_conf["spark.sql.shuffle.partitions"])
        == spark.sparkContext.defaultParallelism
    )
    assert caller_session.conf.getAll == original_conf


def test_compaction_preserves_data_and_load_ids(spark, frame, folder):
    table = Table(spark, folder, max_parts=2)
    for batch_id, key in [(0, None), (1, "a"), (2, None), (1, "replayed"), (3, "b")]:
        changes_df = frame("k string, n int", [(key, batch_id)])
        table.merge(
            changes_df, MergeRule(["k"], newest=["n"]), LoadId("stream", batch_id)
        )
    assert collect_sorted_tuples(table.read()) == [(None, 2), ("a", 1), ("b", 3)]
    assert len(table.data_folders()) == 2


def test_history_records_each_update_exactly_once(feed, buildings):
    with fail_before_publishing("quarantine"):
        feed.run(
            flats.write_listing_history, [(1, 9, 7, 10), (2, 9, None, 20)], buildings
        )
    feed.run(flats.write_listing_history, [(1, 9, 7, 10), (3, 1, 7, 30)], buildings)
    history = collect_sorted_tuples(
        feed.table("history"), "update_id", "price", "build_year"
    )
    assert history == [(1, 10, 1990), (3, 30, 1990)]
    assert collect_sorted_tuples(feed.table("quarantine"), "update_id", "reason") == [
        (2, "null_key")
    ]


def test_late_update_does_not_overwrite_newer_record(
    spark, feed, flats_priced, buildings, folder
):
    initial_df = flats_priced(100, 200)
    null_key_update = (4, 1, None, 1)
    with fail_before_publishing("quarantine"):
        feed.run(
            flats.upsert_current_flats, [(1, 9, 0, None), null_key_update], initial_df
        )
    assert collect_sorted_tuples(feed.table("flats"), "id", "price") == [
        (0, None),
        (1, 200),
    ]
    feed.run(
        flats.upsert_current_flats,
        [(2, 1, 0, 5), (3, 1, 9, 7), null_key_update],
        initial_df,
    )
    current_df = feed.table("flats")
    expected = [(0, None, 1), (1, 200, None), (9, 7, 3)]
    assert (
        collect_sorted_tuples(current_df, "id", "price", "last_update_id") == expected
    )
    assert collect_sorted_tuples(feed.table("quarantine"), "update_id") == [(4,)]
    listings_df = ingest_listings(
        spark, f"{feed.target}/flats", buildings, f"{folder}/listings"
    )
    assert collect_sorted_tuples(listings_df, "flat_id") == [(0,), (9,)]


def test_reposts_are_counted_once_across_restart(feed, frame):
    def run(*records):
        feed.deliver(flats.deduplicate_reposts, frame("id bigint, price int", records))
        return collect_sorted_tuples(feed.table("flats"))

    assert run((5, 100), (6, 100), (7, None)) == [(5, 100, 2), (7, None, 1)]
    with fail_before_publishing("flats"):
        run((1, 100))
    assert run((8, None), (9, 3)) == [(1, 100, 3), (7, None, 2), (9, 3, 1)]


def test_daily_error_metrics_recover_after_failure(feed, frame):
    def run(*scores):
        records = [
            (key, datetime(2024, 3, day, tzinfo=UTC), "m", 0, 10, prediction)
            for key, day, prediction in scores
        ]
        feed.deliver(
            totals.monitor_errors, frame(schemas.PRICE_SCORES.toDDL(), records)
        )
        return collect_sorted_tuples(
            feed.table("errors"), "score_date", "n_rows", "neg_mse"
        )

    assert run((1, 1, 12.0)) == [(date(2024, 3, 1), 1, -4)]
    with fail_before_publishing("errors"):
        run((2, 1, 14.0))
    assert run((1, 1, 12.0), (3, 2, 10.0)) == [
        (date(2024, 3, 1), 2, -10),
        (date(2024, 3, 2), 1, 0),
    ]


def test_category_totals_recover_after_failure(feed, frame):
    def run(*records):
        feed.deliver(
            totals.aggregate_category_totals,
            frame("plan string, y int", records),
            ["plan"],
            "y",
        )
        return collect_sorted_tuples(feed.table("totals"))

    assert run(("a", 1), (None, 0)) == [("plan", None, 1, 0), ("plan", "a", 1, 1)]
    with fail_before_publishing("totals"):
        run((None, 1))
    assert run(("a", 0)) == [("plan", None, 2, 1), ("plan", "a", 2, 1)]


def test_outlier_bounds_are_unchanged_after_restart(feed, flats_priced):
    with fail_before_publishing("accepted"):
        feed.run(
            flats.validate_updates,
            [(1, 1, 1, 200_000), (2, 1, 1, 5)],
            flats_priced(200_000),
        )
    feed.run(flats.validate_updates, [(3, 1, 1, 900_000)], flats_priced(900_000))
    assert collect_sorted_tuples(feed.table("accepted"), "update_id") == [(1,)]
    rejected = collect_sorted_tuples(feed.table("quarantine"), "update_id", "verdict")
    assert rejected == [(2, "price"), (3, "outlier")]


def test_restarted_stream_uses_original_model(
    spark, feed, buildings, flats_priced, folder
):
    estimator = BoostedRegressor(
        Preprocessor("price", "id", scaled=["rooms"]), BoostingParams(rounds=1)
    )
    for update_id, price in ((1, 100), (2, 999)):
        save_stage(spark, estimator.fit(flats_priced(*[price] * 10)), f"{folder}/model")
        updates = [(update_id, 1, 7, None), (1, 1, 7, None)]
        feed.run(flats.predict_update_prices, updates, buildings, f"{folder}/model")
    assert collect_sorted_tuples(feed.table("estimates"), "update_id", "predicted") == [
        (1, 100),
        (2, 100),
    ]


def test_late_update_is_aggregated_by_event_date(spark, feed):
    def run(*updates):
        feed.run(totals.profile_updates, updates, names=["price"])

    with fail_before_publishing("profile"):
        run((1, 1, 7, 10), (2, 30, 7, 50))
    run((1, 1, 7, 10), (3, 1, 7, 30), (4, 1, 7, None))
    profile = collect_sorted_tuples(
        totals.get_daily_profile_table(spark, feed.target).read(),
        "change_date",
        "n",
        "n_missing",
        "mean",
    )
    assert profile == [(date(2024, 3, 1), 2, 1, 20), (date(2024, 3, 30), 1, 0, 50)]


def test_state_recovers_from_failure_between_write_and_checkpoint(
    spark, feed, monkeypatch
):
    original_merge = Table.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("stopped by the test")

    def run(*updates):
        feed.run(totals.profile_updates, updates, names=["price"])

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "merge", merge_then_fail)
        run((1, 1, 7, 10))
    run((1, 1, 7, 10), (2, 1, 7, 30))
    assert collect_sorted_tuples(
        totals.get_daily_profile_table(spark, feed.target).read(), "n", "mean"
    ) == [(2, 20)]


def test_snapshot_file_is_loaded_once_when_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    landing_dir = tmp_path / "landing zone"
    target_dir = str(tmp_path / "target")
    landing_dir.mkdir()

    def load():
        landing_zone = snapshots.LandingZone(session, str(landing_dir))
        snapshots.load_snapshots(landing_zone, target_dir).awaitTermination()

    (landing_dir / "empty.csv").touch()
    load()
    # The malformed lines are synthetic test data.
    (landing_dir / "a +[1].csv").write_text(
        "rooms,floor\n" + "2,5\n" * 700 + "\nrooms,floor\ntorn\n"
    )
    with fail_before_publishing("report"):
        load()
    (landing_dir / "b.csv").write_text(",".join(schemas.SNAPSHOT.names) + "\n")
    load()

    report_df, staging_df, quarantine_df = (
        Table(spark, f"{target_dir}/{name}").read()
        for name in ("report", "staging", "quarantine")
    )
    assert collect_sorted_tuples(report_df) == [
        ("a +[1].csv", False, 700, 1, 1, 1),
        ("b.csv", True, 0, 0, 0, 0),
    ]
    assert (
        collect_sorted_tuples(staging_df, "floor", "rooms", "price")
        == [("5", "2", None)] * 700
    )
    assert collect_sorted_tuples(quarantine_df) == [("a +[1].csv", "torn")]


def test_crlf_parts_load_as_one_file_only_when_marker_exists(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target_dir = str(tmp_path / "target")
    header = ",".join(schemas.SNAPSHOT.names)
    line = ",".join("1" * len(schemas.SNAPSHOT))
    for name in ("march", "april"):
        (landing_dir / name).mkdir(parents=True)
        (landing_dir / name / "part-9").write_bytes(
            f"{header}\r\n{line}\r\n\r\n".encode()
        )
        (landing_dir / name / "part-10").write_bytes(f"{line}\r\n{header}\n".encode())
    (landing_dir / "march" / "READY").write_text("2 parts")

    landing_zone = snapshots.LandingZone(spark, str(landing_dir), marker="READY")
    snapshots.load_snapshots(landing_zone, target_dir).awaitTermination()
    assert collect_sorted_tuples(Table(spark, f"{target_dir}/report").read()) == [
        ("march", True, 2, 1, 1, 0)
    ]
    assert (
        collect_sorted_tuples(
            Table(spark, f"{target_dir}/staging").read(), "has_elevator"
        )
        == [("1",)] * 2
    )
