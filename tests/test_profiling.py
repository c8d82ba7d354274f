from datetime import date

import pytest

from lintel.operators import profiling
from lintel.operators.histograms import compute_histograms
from lintel.operators.sketches import estimate_distinct_counts
from tests.support import collect_sorted_tuples, values

NAN = float("nan")


def test_describe_handles_sparse_columns(frame):
    df = frame(
        "x int, one double, none double, flag boolean",
        [
            (1, 7.0, None, True),
            (2, NAN, NAN, True),
            (3, None, None, False),
            (4, None, None, None),
        ],
    )
    assert collect_sorted_tuples(profiling.describe(df)) == [
        ("none", 0, None, None, None, None, None, None, None),
        ("one", 1, 7, None, 7, 7, 7, 7, 7),
        ("x", 4, 2.5, pytest.approx(1.2909944487), 1, 1.75, 2.5, 3.25, 4),
    ]


def test_describe_by_group_includes_null_group(frame):
    df = frame("g string, x int", [(None, 1), (None, 3), ("a", 5), ("b", None)])
    group_stats = collect_sorted_tuples(
        profiling.describe_by_group(df, ["g"], "x"), "g", "n", "std", "median"
    )
    assert group_stats == [(None, 2, pytest.approx(2**0.5), 2), ("a", 1, None, 5)]


@pytest.fixture
def varied(frame):
    day = date(2024, 3, 1)
    records = [
        (2**62, 0.0, "", day),
        (2**62 + 1, -0.0, " ", day),
        (2**62 + 2, NAN, None, None),
    ]
    return frame("id bigint, x double, s string, d date", records)


def test_profile_returns_exact_counts(varied):
    assert collect_sorted_tuples(profiling.profile(varied)) == [
        ("d", 3, "date", 3, 1, 1),
        ("id", 0, "bigint", 3, 0, 3),
        ("s", 2, "string", 3, 1, 2),
        ("x", 1, "double", 3, 1, 1),
    ]


def test_profile_reports_all_columns_for_empty_input(varied):
    assert (
        collect_sorted_tuples(
            profiling.profile(varied.limit(0)), "n_rows", "n_missing", "n_distinct"
        )
        == [(0, 0, 0)] * 4
    )


def test_distinct_counts_are_exact_for_low_cardinality(varied):
    assert collect_sorted_tuples(estimate_distinct_counts(varied)) == [
        ("d", 2, 1, False),
        ("id", 3, 3, False),
        ("s", 2, 2, True),
        ("x", 2, 1, False),
    ]


def test_last_histogram_bin_includes_maximum(frame):
    df = frame("x int", [(x,) for x in range(11)])
    bins = collect_sorted_tuples(
        compute_histograms(df, ["x"], bins=5), "bin_low", "bin_high", "n_rows"
    )
    assert bins == [(0, 2, 2), (2, 4, 2), (4, 6, 2), (6, 8, 2), (8, 10, 3)]


@pytest.mark.parametrize("bins", [None, 4])
def test_histograms_handle_constant_and_empty_columns(frame, bins):
    df = frame("same int, none double", [(3, None), (3, NAN)])
    assert collect_sorted_tuples(compute_histograms(df, ["same", "none"], bins)) == [
        ("same", 0, 3, 3, 2)
    ]


def test_bin_count_is_derived_from_row_count_when_iqr_is_zero(frame):
    df = frame("x int", [(0,)] * 7 + [(8,)])
    assert values(compute_histograms(df, ["x"]), "n_rows", "bin_no") == [7, 0, 0, 1]
