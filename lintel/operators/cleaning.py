"""The cleaning chain: drop columns, deduplicate, range-filter one column, remove outliers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from lintel.functions.values import any_of, column
from lintel.operators.columns import (
    NUMERIC,
    booleans_to_integers,
    columns_of_type,
    drop_columns,
    require_columns,
)
from lintel.operators.duplicates import (
    COPIES,
    REVISED_COPIES,
    REVISED_KEY,
    find_duplicate_rows,
    count_duplicates,
    merge_duplicate_groups,
)
from lintel.operators.filters import within_bounds
from lintel.operators.outliers import IQR_MULTIPLIER, Fences
from lintel.workspace import map_concurrently, materialize


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the cleaning chain, in the order they are applied.

    Attributes:
        drop: Columns to drop first, so that deduplication ignores them.
        keep: Which row to keep from each group of duplicates: the ``first`` by key, or ``none``.
        bounded: A column that must be non-missing and strictly between ``above`` and ``below``.
        untested: Numeric columns to exclude from outlier detection, in addition to the key.
        whisker: IQR multiplier that sets how far the outlier fences lie beyond the quartiles.
        tolerance: Allowed rank error of the quartiles, as a fraction of the rows; 0 is exact.
        booleans_as_integers: Whether to cast booleans to 0/1 in the result. Applied last, because
            a rarely set flag would be treated as an outlier once it is numeric.
    """

    drop: tuple[str, ...] = ()
    keep: Literal["first", "none"] = "first"
    bounded: str | None = None
    above: float | None = None
    below: float | None = None
    untested: tuple[str, ...] = ()
    whisker: float = IQR_MULTIPLIER
    tolerance: float = 0.0
    booleans_as_integers: bool = False

    def __post_init__(self) -> None:
        if self.keep not in ("first", "none"):
            raise ValueError(f"keep must be 'first' or 'none', not {self.keep!r}")
        if self.bounded is None and (self.above, self.below) != (None, None):
            raise ValueError("bounds need a bounded column")

    def is_kept_copy(self, count_col: str = COPIES) -> Column:
        return lit(True) if self.keep == "first" else col(count_col) == 1

    def is_in_bounds(self) -> Column:
        if self.bounded is None:
            return lit(True)
        return within_bounds(column(self.bounded), self.above, self.below)


@dataclass(frozen=True)
class FittedCleaningChain:
    """Materialized duplicate groups, with outlier fences fitted on those that pass earlier steps.

    If two versions of a table were cleaned, ``revision`` is the chain for the second version and
    ``joint_groups`` holds the duplicate groups of both.
    """

    groups: DataFrame
    key: str
    rules: CleaningRules
    tested: list[str]
    fences: Fences
    revision: FittedCleaningChain | None = None
    joint_groups: DataFrame | None = None

    @classmethod
    def fit(
        cls, groups_df: DataFrame, key: str, rules: CleaningRules
    ) -> FittedCleaningChain:
        """Fit the outlier fences once, on the output of ``count_duplicates``."""
        require_columns(groups_df, rules.untested)
        outlier_cols = columns_of_type(
            groups_df, NUMERIC, exclude=[key, COPIES, *rules.untested]
        )
        candidates_df = groups_df.filter(rules.is_kept_copy() & rules.is_in_bounds())
        fences = Fences.fit(candidates_df, outlier_cols, rules.whisker, rules.tolerance)
        return cls(groups_df, key, rules, outlier_cols, fences)

    def candidates(self) -> DataFrame:
        """Return the deduplicated, in-bounds rows, before outlier removal."""
        return self.groups.filter(
            self.rules.is_kept_copy() & self.rules.is_in_bounds()
        ).drop(COPIES)

    def survivors(self) -> DataFrame:
        """Return the rows that pass every cleaning step."""
        clean_df = self.candidates().filter(self.fences.admit())
        return (
            booleans_to_integers(clean_df)
            if self.rules.booleans_as_integers
            else clean_df
        )

    def unshared_survivors(self) -> tuple[DataFrame, DataFrame]:
        """Return each version's clean rows, excluding keys with a single, identical row in both."""
        if self.revision is None:
            raise ValueError("only one version of the table was cleaned")
        old_key = self._clean_key(self.key, COPIES)
        new_key = self.revision._clean_key(REVISED_KEY, REVISED_COPIES)
        is_shared = coalesce(old_key == new_key, lit(False))
        groups_df = self.joint_groups.filter(~is_shared)

        # Keep a row shared by both versions if another row has the same key.
        key_pairs_df = self.joint_groups.select(
            old_key.alias("_old"), new_key.alias("_new")
        )
        exploded_key = explode(array_distinct(array("_old", "_new"))).alias(self.key)
        keys_df = key_pairs_df.select(exploded_key, expr("_old = _new AS _shared"))
        key_flags_df = keys_df.groupBy(column(self.key)).agg(
            expr("bool_or(_shared) AND count(*) > 1 AS _repeated")
        )
        duplicate_keys_df = materialize(key_flags_df.filter("_repeated"))
        if not duplicate_keys_df.isEmpty():
            shared_df = self.joint_groups.filter(is_shared)
            groups_df = groups_df.unionByName(
                shared_df.join(duplicate_keys_df, self.key, "left_semi")
            )
        old_df, new_df = _split_versions(materialize(groups_df), self.key)
        return (
            replace(self, groups=old_df).survivors(),
            replace(self.revision, groups=new_df).survivors(),
        )

    def _clean_key(self, key: str, count_col: str) -> Column:
        """Return a joint group's ``key`` if it passes cleaning given ``count_col``, else null."""
        is_kept = (col(count_col) > 0) & self.rules.is_kept_copy(count_col)
        return when(is_kept & self.fences.admit(), column(key))


def clean(
    df: DataFrame, key: str, rules: CleaningRules, revised: str | None = None
) -> FittedCleaningChain:
    """Fit the cleaning chain with a single shuffle of the input.

    Duplicates have the same value in the bounded column, so the range filter is applied first,
    during the scan.

    The boolean column ``revised`` marks the rows of a second version of the table. Each version
    gets its own duplicate counts and outlier fences, but they share the shuffle and the
    materialized groups.
    """
    df = drop_columns(df, rules.drop)
    require_columns(df, filter(None, [rules.bounded]))
    groups_df = materialize(
        count_duplicates(df.filter(rules.is_in_bounds()), key, revised)
    )
    if revised is None:
        return FittedCleaningChain.fit(groups_df, key, rules)
    original_chain, revised_chain = map_concurrently(
        df.sparkSession,
        lambda version_df: FittedCleaningChain.fit(version_df, key, rules),
        _split_versions(groups_df, key),
    )
    return replace(original_chain, revision=revised_chain, joint_groups=groups_df)


def _split_versions(joint_groups_df: DataFrame, key: str) -> list[DataFrame]:
    """Split jointly counted duplicate groups into one DataFrame per table version."""
    revised_df = joint_groups_df.withColumns(
        {key: col(REVISED_KEY), COPIES: col(REVISED_COPIES)}
    )
    return [
        groups_df.filter(col(COPIES) > 0).drop(REVISED_KEY, REVISED_COPIES)
        for groups_df in (joint_groups_df, revised_df)
    ]


def fit_cleaning_variants(
    df: DataFrame,
    key: str,
    variants: Mapping[str, CleaningRules],
    all_groups: bool = False,
) -> dict[str, FittedCleaningChain]:
    """Fit several rule sets concurrently from a single pass over ``df``.

    Rows outside every variant's bounds are filtered out in the scan, unless ``all_groups`` is set.
    Variants that drop additional columns re-aggregate the materialized duplicate groups.
    """
    spark = df.sparkSession
    for rules in variants.values():
        require_columns(drop_columns(df, rules.drop), filter(None, [rules.bounded]))
    if not all_groups:
        df = df.filter(any_of(rules.is_in_bounds() for rules in variants.values()))
    drop_sets = list({frozenset(rules.drop) for rules in variants.values()})
    unused_cols = frozenset.intersection(*drop_sets)
    base_groups_df = materialize(count_duplicates(df.drop(*unused_cols), key))

    def regroup(drop_cols: frozenset[str]) -> DataFrame:
        return (
            base_groups_df
            if drop_cols == unused_cols
            else materialize(
                merge_duplicate_groups(base_groups_df.drop(*drop_cols), key)
            )
        )

    groups_by_drop_set = dict(
        zip(drop_sets, map_concurrently(spark, regroup, drop_sets))
    )

    def fit_variant(rules: CleaningRules) -> FittedCleaningChain:
        return FittedCleaningChain.fit(
            groups_by_drop_set[frozenset(rules.drop)], key, rules
        )

    return dict(zip(variants, map_concurrently(spark, fit_variant, variants.values())))


def compare_rules(
    df: DataFrame, key: str, variants: Mapping[str, CleaningRules], metric_col: str
) -> DataFrame:
    """Report each variant's row count after every step and its cleaned ``metric_col`` mean."""
    report_df = None
    for variant, chain in fit_cleaning_variants(
        df, key, variants, all_groups=True
    ).items():
        passes_dedup = chain.rules.is_kept_copy()
        passes_bounds = passes_dedup & chain.rules.is_in_bounds()
        is_clean = passes_bounds & chain.fences.admit()
        summary_df = chain.groups.agg(
            lit(variant).alias("variant"),
            coalesce(F.sum(COPIES), lit(0)).alias("n_input"),
            count_if(passes_dedup).alias("n_deduplicated"),
            count_if(passes_bounds).alias("n_bounded"),
            count_if(is_clean).alias("n_clean"),
            avg(when(is_clean, column(metric_col))).alias("mean"),
        )
        report_df = (
            summary_df if report_df is None else report_df.unionByName(summary_df)
        )
    return report_df


def explain_rejects(df: DataFrame, key: str, rules: CleaningRules) -> DataFrame:
    """Return one row per rejected input row, with the first ``reason`` that applies.

    The reason is ``duplicate``, the name of the bounded column, ``missing_value`` or ``outlier``.
    The last two set ``failed_column``; duplicates set ``first_key``, the smallest key in their
    group. ``df`` is read twice.
    """
    chain = fit_cleaning_variants(df, key, {"rules": rules}, all_groups=True)["rules"]
    duplicates_df = find_duplicate_rows(drop_columns(df, rules.drop), key, chain.groups)
    if rules.keep == "first":
        duplicates_df = duplicates_df.filter(column(key) != col("first_key"))
    duplicate_rejects_df = duplicates_df.select(
        column(key), lit("duplicate").alias("reason"), "first_key"
    )

    in_bounds = rules.is_in_bounds()
    is_valid = coalesce(in_bounds & chain.fences.admit(), lit(False))
    invalid_df = chain.groups.filter(rules.is_kept_copy() & ~is_valid).select(
        column(key), when(in_bounds, chain.fences.fault()).alias("fault")
    )
    other_rejects_df = invalid_df.select(
        column(key),
        coalesce("fault.reason", lit(rules.bounded)).alias("reason"),
        "fault.failed_column",
    )
    return other_rejects_df.unionByName(duplicate_rejects_df, allowMissingColumns=True)
