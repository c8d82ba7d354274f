import pytest
from pyspark.sql.functions import col, when

from lintel.operators import keys
from lintel.operators.joins import lookup_join
from lintel.operators.skew import HotKeys
from tests.support import get_physical_plan, collect_sorted_tuples, values


def make_skewed_df(session, n=6000):
    """Build a DataFrame with key 7 in a third of rows, null in a sixth, and varied keys elsewhere."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 500)
    return session.range(n).withColumn("key", key)


def test_only_hot_keys_are_salted(spark):
    df = make_skewed_df(spark, 200_000)
    salt_counts = dict(
        collect_sorted_tuples(
            df.select("key", HotKeys.of(df, ["key"]).piece_count()).distinct()
        )
    )
    assert salt_counts.pop(7) >= 8 and salt_counts.pop(None) >= 4
    assert set(salt_counts.values()) == {1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(
    frame, spark_without_broadcasts, how, match_nulls
):
    df = make_skewed_df(spark_without_broadcasts)
    lookup_records = [
        (None, "none"),
        *((key, f"name {key}") for key in range(1, 400, 2)),
    ]
    lookup_df = frame("key int, name string", lookup_records, spark_without_broadcasts)
    salted_df = lookup_join(
        df, lookup_df, ["key"], spread_by=["id"], how=how, match_nulls=match_nulls
    )
    condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    assert "_piece" in get_physical_plan(
        salted_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        df.join(lookup_df, condition, how).drop(lookup_df.key)
    )


def test_broadcast_depends_on_lookup_size(spark, frame):
    df = make_skewed_df(spark)
    lookup_df = frame("key bigint, name string", [(7, "seven")])
    broadcast_df = lookup_join(df, lookup_df, ["key"], spread_by=["id"])
    salted_df = lookup_join(
        df, lookup_df, ["key"], spread_by=["id"], lookup_bytes=2**40
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "_piece" not in get_physical_plan(broadcast_df)
    assert "_piece" in get_physical_plan(salted_df)


def test_key_validation_compares_strings_exactly(frame):
    df = frame("code string", [("a",), ("A",), ("a ",), ("",), ("",), (None,)])
    assert collect_sorted_tuples(keys.find_key_violations(df, "code")) == [
        ("missing", None, 1),
        ("repeated", "", 2),
    ]


def test_conflict_with_existing_key_raises_violation(frame):
    existing_df = frame("id int", [(1,), (2,)])
    keys.require_unique_key(frame("id int", [(3,)]), "id", existing_df)
    with pytest.raises(keys.KeyViolation, match="2 in 2 rows"):
        keys.require_unique_key(frame("id int", [(2,), (3,)]), "id", existing_df)


def test_upsert_replaces_whole_rows(frame):
    existing_df = frame("id int, v string", [(1, "a"), (2, "b")])
    changes_df = frame("v string, id int", [(None, 2), ("d", 3)])
    assert collect_sorted_tuples(keys.upsert(existing_df, changes_df, "id")) == [
        (1, "a"),
        (2, None),
        (3, "d"),
    ]


def test_keeps_only_changes_newer_than_existing_version(frame):
    ddl = "id int, at int, message int"
    existing_df = frame(ddl, [(1, None, None), (2, 5, 1), (3, 5, 1), (4, 5, 1)])
    changes_df = frame(
        ddl, [(1, 1, 1), (2, 4, 9), (3, 5, 1), (4, 5, 2), (4, 3, 7), (5, 1, 1)]
    )
    latest_df = keys.get_latest_per_key(changes_df, ["id"], ["at", "message"])
    newer_df = keys.filter_newer_changes(
        latest_df, existing_df, "id", ["at", "message"]
    )
    assert collect_sorted_tuples(newer_df) == [(1, 1, 1), (4, 5, 2), (5, 1, 1)]


def test_inserts_are_classified_by_first_matching_rule(frame):
    incoming_df = frame(
        "id int, key int", [(1, None), (2, 10), (3, 10), (4, 20), (5, 20), (6, 30)]
    )
    classified_df = keys.classify_inserts(
        incoming_df, frame("key int", [(10,), (40,)]), "key", "id"
    )
    assert values(classified_df, "outcome") == [
        "null_key",
        "exists",
        "exists",
        "repeated",
        "repeated",
        "inserted",
    ]


def test_diff_by_key_uses_null_safe_equality(frame):
    before_df = frame("id int, v int", [(1, None), (2, None), (3, 3)])
    after_df = frame("id int, v int", [(1, None), (2, 2), (4, None)])
    changes = collect_sorted_tuples(
        keys.diff_by_key(before_df, after_df, "id"), "id", "change_kind"
    )
    assert changes == [(2, "changed"), (3, "removed"), (4, "added")]
