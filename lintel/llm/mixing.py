"""Mix sources according to target weights, using only DataFrame functions.

Each source's target is filled with full epochs first. The remainder comes from weighted sampling
without replacement (Efraimidis and Spirakis 2006): each document gets an exponential sampling key
divided by its quality, and documents are selected in key order until their cumulative size reaches
the budget.

To avoid sorting an entire source, sizes are aggregated into narrow bands of the key's logarithm,
which stay small regardless of the quality distribution. Only the band containing the budget cutoff
is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from lintel.functions.values import column, collection_literal
from lintel.llm.frames import hash_bucket, unique_column_name
from lintel.llm.words import WORD_PATTERN
from lintel.operators.ordering import add_sorted_row_numbers
from lintel.workspace import materialize, materialized

_HASH_BUCKETS = 2**52
_MIN_QUALITY, _MAX_QUALITY = 1e-12, 1e12


def word_count(text: str = "text") -> Column:
    """Return the number of words in a text column, or 0 for null."""
    n_words = regexp_count(column(text).cast("string"), lit(WORD_PATTERN))
    return coalesce(n_words, lit(0)).cast("bigint")


def prose_ratio(text: str = "text") -> Column:
    """Return a cheap quality weight up to 1: the fraction of bytes that are not digits or symbols."""
    full_text = coalesce(column(text).cast("string"), lit(""))
    prose = regexp_replace(full_text, r"[#-&*+/-9<->@\[-`{-~]+", "")
    return (octet_length(prose) + 1) / (octet_length(full_text) + 1)


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign ``weights`` to sources round-robin, returning ``source`` and ``weight`` columns.

    Sources are ordered by code point, with null last.
    """
    sources = docs.select(column(source).cast("string").alias("source")).distinct()
    ranked = add_sorted_row_numbers(sources, [asc_nulls_last("source")], "rank")
    weight = collection_literal(list(weights), "array<double>")[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, the per-source ``target`` and ``copies`` to every row.

    A budget of ``share`` times the total size is allocated to sources by weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources. A source's sampled size differs from its target by at most half the size of the sample
    at the cutoff.

    Null is treated as a regular source. Sources without a positive weight are not sampled. Null or
    empty texts have size 0, and long texts are never split. Rows with null, NaN or non-positive
    quality are sampled last. Rows with the same key, size and quality are sampled as one unit.
    Empty input produces empty output, and existing columns with the four output names are replaced.

    Args:
        weights: DataFrame with ``source`` and ``weight`` columns.
        size: size of each row. Defaults to the ``word_count`` of ``text``.
        quality: sampling weight of each row. Defaults to the ``prose_ratio`` of ``text``.
    """
    size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    quality = nanvl(
        (prose_ratio() if quality is None else quality).cast("double"), lit(0.0)
    )
    quality = least(greatest(quality, lit(_MIN_QUALITY)), lit(_MAX_QUALITY))
    inputs_col = unique_column_name(docs, "own")
    plan_col = unique_column_name(docs, "plan")
    input_exprs = {
        "source": column(source).cast("string"),
        "size": size,
        "quality": quality,
    }
    with_inputs = docs.withColumn(
        inputs_col, struct(*(expr.alias(name) for name, expr in input_exprs.items()))
    )

    source_key, size, quality = (col(inputs_col)[name] for name in input_exprs)
    uniform = (
        hash_bucket(_HASH_BUCKETS, lit(seed), column(key), size, quality) + 0.5
    ) / _HASH_BUCKETS
    sampling_key = log(-log(uniform) / quality)
    draws = with_inputs.select(
        source_key.alias("source"), size.alias("size"), sampling_key.alias("draw")
    )
    with materialized(draws) as cached:
        plans = materialize(
            _add_sampling_cutoffs(
                cached, _compute_source_targets(cached, weights, share, max_epochs)
            )
        )

    plans = plans.select(struct("*").alias(plan_col))
    planned = with_inputs.join(
        plans, source_key.eqNullSafe(col(plan_col)["source"]), "left"
    )
    is_sampled = coalesce(sampling_key <= col(plan_col)["last_draw"], lit(False))
    source_columns = {name: col(plan_col)[name] for name in ("source_size", "target")}
    copies = col(plan_col)["epochs"] + is_sampled.cast("int")
    return planned.withColumns({"size": size, **source_columns, "copies": copies}).drop(
        inputs_col, plan_col
    )


def mix_corpus(docs: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged by its ``copies`` from ``plan_mix``."""
    row_col = unique_column_name(docs, "row")
    planned = plan_mix(docs.withColumn(row_col, struct("*")), weights, **settings)
    repeated = planned.select(row_col, explode(array_repeat(lit(0), "copies")))
    return repeated.select(f"{row_col}.*")


def _compute_source_targets(
    draws: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, full ``epochs`` and remaining ``budget``."""
    weight = nanvl(col("weight").cast("double"), lit(0.0)).alias("weight")
    source_weights = weights.select(col("source").cast("string"), weight)
    sources = (
        draws.unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.max("weight").alias("weight"))
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    sources = materialize(sources.filter("source_size IS NOT NULL"))
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")

    # The size per unit of weight increases each time the excess of capped sources is redistributed.
    size_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * size_per_weight < cap)
        total, capped_size, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(when((weight > 0) & ~is_uncapped, cap)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            break
        size_per_weight = max(
            size_per_weight, (share * total - (capped_size or 0)) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    return (
        sources.withColumn("target", least(cap, weight * size_per_weight))
        .withColumn("epochs", epochs)
        .withColumn("budget", F.expr("target - epochs * source_size"))
    )


def _add_sampling_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``last_draw`` cutoff. Rows with ``draw <= last_draw`` fill the budget."""
    bands_per_unit = 2 ** math.ceil(math.log2(draws.count() + 1) / 2 - 2)
    banded = draws.withColumn("band", ceil(col("draw") * bands_per_unit))

    def sum_preceding_sizes(order_col: str) -> Column:
        window = Window.partitionBy("source").orderBy(order_col)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum("size").over(preceding_rows), lit(0))

    cutoff_bands = (
        _join_on_source(
            banded.groupBy("source", "band").agg(F.sum("size").alias("size")), targets
        )
        .withColumn("left", col("budget") - sum_preceding_sizes("band"))
        .filter("left > 0 AND left <= size")
        .select("source", "band", "left")
    )
    # Select a sample if at least half of it fits the budget. Earlier bands are selected in full.
    max_selected_key = F.max(when(col("middle") <= col("left"), col("draw")))
    cutoffs = (
        _join_on_source(banded, materialize(cutoff_bands), "band")
        .groupBy("source", "band", "left", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("middle", sum_preceding_sizes("draw") + col("size") / 2)
        .groupBy("source")
        .agg(
            coalesce(max_selected_key, (F.min("band") - 1) / bands_per_unit).alias(
                "last_draw"
            )
        )
    )
    return _join_on_source(targets, cutoffs, how="left")


def _join_on_source(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``source`` and any additional ``keys``."""
    right_keys = {name: f"other_{name}" for name in ("source", *keys)}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
