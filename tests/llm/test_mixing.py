from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lintel.llm.mixing import assign_cyclic_weights, mix_corpus, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_tuples

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs(spark):
    """Create sources with 6,000, 600 and 60 rows. Quality is 9 for even IDs and 1 for odd IDs."""
    source_expr = (
        "CASE WHEN id < 6000 THEN 'big' WHEN id < 6600 THEN 'mid' END AS source"
    )
    return spark.range(6660).selectExpr(
        "id AS doc_id", source_expr, "if(id % 2 = 0, 9, 1) AS quality"
    )


@pytest.fixture(scope="module")
def plan(frame):
    weights_df = frame(
        WEIGHT_SCHEMA, [("big", 1.0), ("mid", 2.0), (None, 5.0), ("absent", 9.0)]
    )
    options = {"share": 0.3, "size": lit(10), "quality": col("quality")}
    return lambda docs: plan_mix(docs, weights_df, **options)


@pytest.fixture(scope="module")
def planned(plan, docs):
    return plan(docs)


def test_capped_source_excess_is_redistributed_by_weight(planned):
    totals_df = planned.groupBy("source", "target").agg(F.sum(expr("size * copies")))
    assert collect_sorted_tuples(totals_df) == [
        (None, 1800, 1800),
        ("big", pytest.approx(6060), 6060),
        ("mid", pytest.approx(12120), 12120),
    ]


def test_full_epochs_are_allocated_before_sampling(planned):
    copy_ranges = collect_sorted_tuples(
        planned.groupBy("source").agg(F.min("copies"), F.max("copies"))
    )
    assert copy_ranges == [(None, 3, 3), ("big", 0, 1), ("mid", 2, 3)]


def test_sampling_is_weighted_by_quality(planned):
    sample_counts = Counter(
        collect_sorted_tuples(
            planned.filter("source = 'big' AND copies = 1"), "quality"
        )
    )
    assert 6 < sample_counts[9,] / sample_counts[1,] < 11


def test_sampling_is_partition_independent_and_avoids_python_udfs(plan, planned, docs):
    assert collect_sorted_tuples(plan(docs.repartition(3))) == collect_sorted_tuples(
        planned
    )
    assert "Python" not in get_physical_plan(
        planned
    ) and "Arrow" not in get_physical_plan(planned)


def test_weights_cycle_in_code_point_order_with_nulls_last(frame):
    sources = [None, "b", "🙂", "Ａ", "B", "", "b"]
    weights = dict(
        collect_sorted_tuples(
            assign_cyclic_weights(frame("source string", zip(sources)), (1, 2, 3))
        )
    )
    assert weights == {"": 1, "B": 2, "b": 3, "Ａ": 1, "🙂": 2, None: 3}


def test_edge_case_rows_are_replicated_as_planned(frame):
    records = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        (None, generate_text(1), None),
        (21, None, "mute"),
        *[(20, "a b", "tiny")] * 2,
    ]
    docs = with_conflicting_columns(
        frame(SOURCED_DOCUMENT_SCHEMA, records), "size", "copies", "own", "plan", "row"
    )
    weights_df = assign_cyclic_weights(docs, (1, 2, 3))
    plan_rows = plan_mix(docs, weights_df).collect()
    mixed_df = mix_corpus(docs, weights_df)
    assert all(
        row.size == len(split_words(row.text)) and 0 <= row.copies <= 3
        for row in plan_rows
    )
    targets = {row.source: row.target for row in plan_rows}
    assert (targets["tiny"], targets["mute"], targets[None]) == (12, 0, 180)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id")) == Counter(
        (row.doc_id,) for row in plan_rows for _ in range(row.copies)
    )


def test_empty_input_returns_no_rows(frame):
    docs = frame(SOURCED_DOCUMENT_SCHEMA, [])
    assert mix_corpus(docs, assign_cyclic_weights(docs, (1, 2))).count() == 0
