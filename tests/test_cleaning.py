import pytest

from lintel.operators import duplicates
from lintel.operators.cleaning import (
    CleaningRules,
    clean,
    compare_rules,
    explain_rejects,
)
from lintel.operators.keys import diff_by_key
from lintel.operators.outliers import (
    Fences,
    build_fence_report,
    flag_outliers_iteratively,
    remove_outliers,
)
from tests.support import collect_sorted_tuples, values

NAN = float("nan")


@pytest.fixture
def numbers(frame):
    return lambda *xs: frame("id int, x double", list(enumerate(xs)))


def test_deduplication_treats_null_and_nan_as_equal(numbers):
    df = numbers(1.0, 1.0, 2.0, None, NAN, 0.0, -0.0)
    assert values(duplicates.deduplicate_keep_first(df, "id"), "id") == [0, 2, 3, 5]
    assert values(duplicates.deduplicate_keep_none(df, "id"), "id") == [2]
    duplicate_rows = collect_sorted_tuples(duplicates.find_duplicate_rows(df, "id"))
    assert duplicate_rows == [
        (0, 0, 2),
        (1, 0, 2),
        (3, 3, 2),
        (4, 3, 2),
        (5, 5, 2),
        (6, 5, 2),
    ]


def test_fences_round_trip_through_dataframe(spark, numbers):
    fences = Fences.fit(numbers(1, 2, 3, 4), ["x"])
    assert collect_sorted_tuples(fences.to_frame(spark)) == [
        ("x", 1.75, 3.25, -0.5, 5.5)
    ]
    assert Fences.from_frame(fences.to_frame(spark)) == fences


@pytest.mark.parametrize(
    ("given", "kept"),
    [
        ((1, 2, 3, 4, 7), [1, 2, 3, 4, 7]),
        ((1, 2, 3, 4, 8), [1, 2, 3, 4]),
        ((5, 5, 5, 5, 6, None, NAN), [5, 5, 5, 5]),
        ((None, None), [None, None]),
        ((), []),
    ],
    ids=["on the fence", "beyond it", "no spread", "no values", "no rows"],
)
def test_outlier_filter(numbers, given, kept):
    assert values(remove_outliers(numbers(*given), untested=["id"]), "x") == kept


def test_fences_are_not_recomputed_within_a_pass(frame):
    df = frame("a int, b int", [(1, 1), (2, 2), (3, 3), (4, 10), (100, 20)])
    assert values(remove_outliers(df), "a", "a") == [1, 2, 3, 4]
    assert values(
        flag_outliers_iteratively(df, ["a", "b"]), "removed_in_pass", "a"
    ) == [
        None,
        None,
        None,
        2,
        1,
    ]


def test_outlier_iteration_stops_when_no_rows_remain(frame):
    df = frame("id int, a int, b int", [(1, 1, None), (2, None, 1)])
    assert values(flag_outliers_iteratively(df, ["a", "b"]), "removed_in_pass") == [
        1,
        1,
    ]


def test_fence_report_n_only_excludes_rows_failing_multiple_columns(frame):
    df = frame(
        "a int, b int, c int", [(5, 5, None)] * 9 + [(0, 5, None), (9, None, None)]
    )
    report_df = build_fence_report(df, ["a", "b", "c"], Fences.fit(df, ["a", "b", "c"]))
    assert collect_sorted_tuples(
        report_df, "column_name", "q1", "n_null", "n_below", "n_above", "n_only"
    ) == [
        ("a", 5, 0, 1, 1, 1),
        ("b", 5, 1, 0, 0, 0),
        ("c", None, 11, 0, 0, 0),
    ]


@pytest.fixture
def advertisements(frame):
    valid_rows = [(n, 100 + n, 50.0, n == 3) for n in range(1, 9)]
    dirty_rows = [(9, 101, 50.0, False), (10, 102, 50.0, True), (11, 10, 50.0, False)]
    dirty_rows += [
        (12, None, 50.0, False),
        (13, 900, NAN, False),
        (14, 900, 999.0, False),
    ]
    return frame(
        "id int, price int, area double, rare boolean", valid_rows + dirty_rows
    )


LENIENT_RULES = CleaningRules(bounded="price", above=10, booleans_as_integers=True)
STRICT_RULES = CleaningRules(
    drop=("rare",), keep="none", bounded="price", above=10, below=900
)


def test_rare_boolean_value_is_not_an_outlier(advertisements):
    cleaned_df = clean(advertisements, "id", LENIENT_RULES).survivors()
    assert collect_sorted_tuples(cleaned_df, "id", "rare") == [
        (n, int(n in (3, 10))) for n in (*range(1, 9), 10)
    ]


def test_rejected_rows_report_first_failed_rule(advertisements):
    assert collect_sorted_tuples(
        explain_rejects(advertisements, "id", LENIENT_RULES)
    ) == [
        (9, "duplicate", None, 1),
        (11, "price", None, None),
        (12, "price", None, None),
        (13, "missing_value", "area", None),
        (14, "outlier", "area", None),
    ]


def test_each_input_row_is_either_retained_or_rejected(advertisements):
    retained_ids = values(clean(advertisements, "id", STRICT_RULES).survivors(), "id")
    rejected_ids = values(explain_rejects(advertisements, "id", STRICT_RULES), "id")
    assert retained_ids == [3, 4, 5, 6, 7, 8]
    assert sorted(retained_ids + rejected_ids) == list(range(1, 15))


def test_compare_rules_reports_row_counts_per_step(advertisements):
    report_df = compare_rules(
        advertisements, "id", {"lenient": LENIENT_RULES, "strict": STRICT_RULES}, "area"
    )
    assert collect_sorted_tuples(report_df) == [
        ("lenient", 14, 13, 11, 9, 50),
        ("strict", 14, 10, 6, 6, 50),
    ]


@pytest.mark.parametrize(
    "rules", [{"drop": ("typo",)}, {"bounded": "typo"}, {"untested": ("typo",)}]
)
def test_unknown_column_in_rules_raises(advertisements, rules):
    with pytest.raises(ValueError, match="typo"):
        clean(advertisements, "id", CleaningRules(**rules))


@pytest.mark.parametrize("keep", ["first", "none"])
def test_cleaning_versions_together_matches_cleaning_separately(frame, keep):
    ddl = "id int, x double"
    rules = CleaningRules(keep=keep)
    shared_rows = [
        *((n, float(n)) for n in range(1, 13)),
        (13, 30.0),
        (None, 4.5),
        (2, 2.5),
        (14, NAN),
    ]
    old_df = frame(ddl, [*shared_rows, (0, 5.0), (15, 6.5), (16, 7.5)])
    new_df = frame(
        ddl,
        [*shared_rows, (0, 5.5), (15, 6.0), *((n, float(n)) for n in range(20, 28))],
    )
    combined_df = old_df.selectExpr("*", "false AS is_new").union(
        new_df.selectExpr("*", "true")
    )
    combined_result = clean(combined_df, "id", rules, revised="is_new")
    expected_dfs = [clean(df, "id", rules).survivors() for df in (old_df, new_df)]
    assert combined_result.fences != combined_result.revision.fences
    assert collect_sorted_tuples(combined_result.survivors()) == collect_sorted_tuples(
        expected_dfs[0]
    )
    assert collect_sorted_tuples(
        combined_result.revision.survivors()
    ) == collect_sorted_tuples(expected_dfs[1])
    unshared_dfs = combined_result.unshared_survivors()
    assert collect_sorted_tuples(
        diff_by_key(*unshared_dfs, "id")
    ) == collect_sorted_tuples(diff_by_key(*expected_dfs, "id"))
    assert not {1, 3, 4} & {
        key for df in unshared_dfs for key, _ in collect_sorted_tuples(df)
    }
