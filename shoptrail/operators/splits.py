"""Training and holdout splits for sessions. Each split function adds a ``split`` column."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, lit, struct, when

from shoptrail.functions.chance import uniform
from shoptrail.functions.quantiles import approx_quantile
from shoptrail.operators.numbering import number_rows
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.scratch import materialize


def random_split(
    sessions: DataFrame, test_fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Assign each session to 'test' with probability ``test_fraction``.

    The assignment depends only on the session ID and seed, so it is stable as new data arrives.
    """
    return sessions.withColumn(
        "split", _split(uniform(seed, SESSION_ID) >= test_fraction, "test")
    )


def chronological_split(sessions: DataFrame, train_fraction: float = 0.95) -> DataFrame:
    """Number sessions from 1 by ``start_ms`` and ID; assign exactly the first floor(train_fraction * n) to 'train'."""
    numbered_df, row_count = number_rows(sessions, _start_time_order())
    return numbered_df.withColumn(
        "split",
        _split(col("position") <= _split_size(train_fraction, row_count), "valid"),
    )


def select_earliest_sessions(
    sessions: DataFrame, train_fraction: float = 0.95
) -> DataFrame:
    """Return the sessions that ``chronological_split`` assigns to 'train', without adding columns.

    Session IDs must be unique. Only start times and IDs are sorted, so full rows are not shuffled.
    """
    materialized_df = materialize(sessions)
    sort_keys_df = materialized_df.select("start_ms", SESSION_ID)
    numbered_df, row_count = number_rows(sort_keys_df, _start_time_order())
    first_holdout_row = numbered_df.filter(
        col("position") == _split_size(train_fraction, row_count) + 1
    ).first()
    if first_holdout_row is None:
        return materialized_df
    cutoff = (
        lit(first_holdout_row[name]).cast(dtype).alias(name)
        for name, dtype in sort_keys_df.dtypes
    )
    return materialized_df.filter(struct(*sort_keys_df.columns) < struct(*cutoff))


def positional_split(sessions: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Number sessions from 0 by ``start_ms`` and ID; assign positions <= floor(train_fraction * n) to 'train'."""
    numbered_df, row_count = number_rows(sessions, _start_time_order(), start=0)
    return numbered_df.withColumn(
        "split",
        _split(col("position") <= _split_size(train_fraction, row_count), "test"),
    )


def time_cutoff_split(sessions: DataFrame, train_fraction: float = 0.95) -> DataFrame:
    """Split at ``cut_ms``, an approximate quantile of the start times, to avoid a sort."""
    cutoff_ms = sessions.agg(approx_quantile(col("start_ms"), train_fraction)).first()[
        0
    ]
    with_cutoff = sessions.withColumn("cut_ms", lit(cutoff_ms).cast("bigint"))
    return with_cutoff.withColumn(
        "split", _split(col("start_ms") <= col("cut_ms"), "valid")
    )


def _start_time_order() -> list[Column]:
    return [asc("start_ms"), asc(SESSION_ID)]


def _split_size(fraction: float, row_count: int) -> int:
    return math.floor(Fraction(str(fraction)) * row_count)


def _split(is_train: Column, holdout_label: str) -> Column:
    return when(is_train, "train").otherwise(holdout_label)
