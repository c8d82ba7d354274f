"""Training row and feature selection for the subscriber churn model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lintel.features.preprocessing import Preprocessor
from lintel.features.roles import infer_column_roles
from lintel.functions.values import column
from lintel.operators.columns import columns_of_type

KEY = "id"
TARGET = "target"

# Keys, the label and the dates. ``end_date`` would leak the label.
NON_FEATURE_COLUMNS = (KEY, "customer_id", "begin_date", "end_date", TARGET)

# String columns with more than two distinct values.
MULTI_CATEGORY_COLUMNS = ("contract_type", "payment_method", "sales_office")


def get_labelled_subscribers(subscribers_df: DataFrame) -> DataFrame:
    """Return the subscribers labelled as retained (0) or churned (1)."""
    return subscribers_df.filter(col(TARGET).isin(0, 1))


def select_model_columns(subscribers_df: DataFrame) -> DataFrame:
    """Select the key, the label and the input columns of ``build_churn_preprocessor``."""
    input_columns = columns_of_type(
        subscribers_df, ["text", "float"], NON_FEATURE_COLUMNS
    )
    return subscribers_df.select(KEY, *map(column, input_columns), TARGET)


def build_churn_preprocessor(train_df: DataFrame) -> Preprocessor:
    """Build a preprocessor that encodes string columns and scales doubles.

    Two-valued strings become indicators; other strings are target-encoded.
    """
    roles = infer_column_roles(train_df, ["text"], NON_FEATURE_COLUMNS)
    return Preprocessor.for_roles("indicated", roles, TARGET, KEY)
