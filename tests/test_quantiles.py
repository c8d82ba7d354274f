import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lintel.operators.quantiles import compute_grouped_quantiles, compute_quantiles
from lintel.operators.sketches import estimate_quantiles
from tests.support import assert_within_rank_error, collect_sorted_tuples

NAN, INFINITY = float("nan"), float("inf")
PROBABILITIES = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)


def test_quartiles_are_interpolated(frame):
    df = frame(
        "x double, none int", [(x, None) for x in (4.0, 1.0, None, 3.0, NAN, 2.0)]
    )
    actual = compute_quantiles(df, ["x", "none"])
    assert (actual["x"].n, actual["x"].at) == (4, {0.25: 1.75, 0.5: 2.5, 0.75: 3.25})
    assert (actual["none"].n, actual["none"].at[0.5]) == (0, None)


def test_infinities_do_not_affect_interior_quantiles(frame):
    df = frame("x double", [(x,) for x in (-INFINITY, -1.0, 0.0, 1.0, INFINITY)])
    assert list(compute_quantiles(df, ["x"], (0, 0.25, 0.5, 1))["x"].at.values()) == [
        -INFINITY,
        -1,
        0,
        INFINITY,
    ]


def test_quantiles_are_exact_for_clustered_and_wide_range_values(frame):
    rng = random.Random(3)
    generators = {
        "last_bits": lambda: 1 + rng.randint(0, 300) * 2**-52,
        "nested": lambda: 47 + rng.random() * 10.0 ** -rng.choice([3, 8, 13]),
        "any_size": lambda: rng.choice([-1, 1]) * 10.0 ** rng.uniform(-320, 300),
        "mostly_zero": lambda: rng.choice([0.0, -0.0, 0.0, rng.gauss()]),
    }
    records = [
        tuple(generate() for generate in generators.values()) for _ in range(2002)
    ]
    actual = compute_quantiles(
        frame(", ".join(f"{name} double" for name in generators), records),
        list(generators),
        PROBABILITIES,
    )
    for name, numbers in zip(generators, zip(*records)):
        assert list(actual[name].at.values()) == list(
            np.quantile(numbers, PROBABILITIES)
        ), name


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e12, 1e12) | st.floats(5, 5.0001), min_size=1, max_size=40))
def test_quantiles_match_numpy(frame, numbers):
    actual = compute_quantiles(
        frame("x double", [(x,) for x in numbers]), ["x"], PROBABILITIES
    )["x"]
    assert list(actual.at.values()) == pytest.approx(
        list(np.quantile(numbers, PROBABILITIES)), rel=1e-12
    )


def test_approximate_quantiles_are_within_tolerance(spark):
    df = spark.range(1_000_000).select((1000 + F.pow(col("id") / 1000, 2)).alias("x"))
    numbers = df.toArrow()["x"].to_numpy()
    for p, estimate in estimate_quantiles(df, ["x"], tolerance=0.001)["x"].at.items():
        assert_within_rank_error(estimate, numbers, p)


def test_grouped_quantiles_are_exact(frame):
    rng = random.Random(5)
    records = [
        (rng.choice([0, None, rng.randint(1, 300)]), float(rng.randint(-50, 900)))
        for _ in range(3000)
    ]
    df = frame("g int, x double", [*records, (0, NAN), (999, None)])
    actual = collect_sorted_tuples(
        compute_grouped_quantiles(df, ["g"], "x", {"low": 0.25, "top": 1.0})
    )
    assert {group for group, *_ in actual} == {group for group, _ in records}
    for group, *quantiles in actual:
        assert quantiles == list(
            np.quantile([x for g, x in records if g == group], [0.25, 1.0])
        )


def test_rejects_tolerance_beyond_sketch_accuracy(spark):
    with pytest.raises(ValueError, match="tolerance"):
        estimate_quantiles(spark.range(5), ["id"], tolerance=1e-6)
