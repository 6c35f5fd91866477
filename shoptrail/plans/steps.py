"""Initial steps shared by both file-based flows: transform and write the events, then validate them."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from shoptrail.operators.numbering import sorted_ranges
from shoptrail.plans.runs import Run, Step
from shoptrail.quality.expectations import run_suite, load_suite
from shoptrail.sources.datasets import dataset_path, read_dataset
from shoptrail.sources.schemas import EPOCH_MS, SESSION_ID

BROWSING_DATASET = "browsing_train"


class TrainingResult(NamedTuple):
    """The output of a training flow: the saved model's directory, its metrics and per-session predictions."""

    model_dir: str
    metrics: dict[str, float | None]
    predictions: DataFrame


def run_transform_step(
    run: Run, input_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> Step:
    """Write the transformed browsing events, globally sorted by session and time in file name order."""

    def build_sorted_events() -> DataFrame:
        events_df = transform(read_dataset(run.spark, input_dir, BROWSING_DATASET))
        return sorted_ranges(
            events_df, [asc_nulls_last(SESSION_ID), asc_nulls_last(EPOCH_MS)]
        )

    return run.dataset(
        "transform",
        BROWSING_DATASET,
        [dataset_path(input_dir, BROWSING_DATASET)],
        build_sorted_events,
    )


def run_validate_step(
    run: Run,
    dataset_name: str,
    df: DataFrame,
    source_id: str,
    suite_dir: str | None = None,
) -> Step:
    """Validate ``df``, identified by ``source_id``, with the flow's ``dataset_name`` suite. Failures are not fatal."""
    suite = load_suite(run.spark, run.flow, dataset_name, suite_dir)
    return run.dataset(
        "validate", dataset_name, [source_id, suite], lambda: run_suite(df, suite)
    )
