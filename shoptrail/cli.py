"""Run a shoptrail job. Cluster settings come from spark-submit or spark-defaults.conf."""

import argparse
import importlib
import inspect
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import scoring, weekly
from shoptrail.plans.intent import run_intent_flow, run_warehouse_intent_flow
from shoptrail.plans.recommender import run_embedding_sweep, run_recommender_flow
from shoptrail.plans.runs import run_history
from shoptrail.plans.steps import TrainingResult
from shoptrail.plans.warehouse import (
    build_models,
    run_export_flow,
    upload_exports,
    register_uploaded_tables,
)
from shoptrail.session import build_session
from shoptrail.sources.catalog import Schema
from shoptrail.sources.datasets import read_dataset
from shoptrail.sources.exports import convert_exports, export_paths
from shoptrail.streaming.jobs import run_stream

MAX_DISPLAY_ROWS = 40


def convert(
    spark: SparkSession,
    export_dir: str,
    data_dir: str,
    multiline: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Convert the three CSV exports to the Parquet datasets that the flows read.

    ``partition_by`` lists the partition columns, such as browsing_train.event_type.
    """
    paths = export_paths(export_dir)
    partition_cols = defaultdict(list)
    for dataset, _, column in (entry.partition(".") for entry in partition_by):
        if dataset not in paths or not column:
            raise SystemExit(
                f"Give partition columns as <dataset>.<column>; the datasets are {', '.join(paths)}"
            )
        partition_cols[dataset].append(column)
    convert_exports(spark, paths, data_dir, partition_cols, multiline)


def build(
    spark: SparkSession,
    landing_schema: str,
    schema: str,
    warehouse_dir: str | None = None,
) -> dict:
    """Create or replace the seven warehouse models from the tables that 'upload' loaded."""
    return build_models(
        spark,
        register_uploaded_tables(Schema(spark, landing_schema, warehouse_dir)),
        schema,
        warehouse_dir,
    )


def warehouse_flow(
    spark: SparkSession,
    landing_schema: str,
    schema: str,
    output_dir: str,
    run_id: str,
    settings_file: str | None = None,
    origin: str | None = None,
    suite_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> TrainingResult:
    """Build the models from the tables that 'upload' loaded and, if they pass validation, train on them."""
    sources = register_uploaded_tables(Schema(spark, landing_schema, warehouse_dir))
    return run_warehouse_intent_flow(
        spark, sources, schema, output_dir, run_id, settings_file, origin, suite_dir
    )


def score_requests(
    spark: SparkSession, data_dir: str, model_dir: str, output_path: str
) -> DataFrame:
    """Score the logged intent requests with a saved classifier."""
    return scoring.score_intent_requests(
        read_dataset(spark, data_dir, "intent_requests"), model_dir, output_path
    )


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_path: str,
    fallback: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Answer the logged recommendation requests with a saved recommender.

    With ``fallback``, requests with no recommendation get random known products, sampled using ``seed``.
    """
    requests_df = read_dataset(spark, data_dir, "rec_requests")
    if fallback:
        return scoring.score_requests_with_fallback(
            requests_df, model_dir, output_path, seed
        )
    return scoring.score_product_requests(requests_df, model_dir, output_path)


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame | None:
    """Run a predefined query such as warehouse.session_stats, and show or write its result."""
    module_name, _, function_name = name.partition(".")
    try:
        query_fn = getattr(
            importlib.import_module(f"shoptrail.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(
            f"There is no query {name!r}; give module and function, as in the README"
        ) from None
    result_df = query_fn(spark, data_dir)
    if output_path is None:
        return result_df
    result_df.write.parquet(output_path)
    return None


COMMANDS: dict[str, Callable] = {
    "convert": convert,
    "upload": upload_exports,
    "build": build,
    "export-flow": run_export_flow,
    "intent-flow": run_intent_flow,
    "warehouse-flow": warehouse_flow,
    "recommender-flow": run_recommender_flow,
    "sweep": run_embedding_sweep,
    "retrain": weekly.retrain_intent,
    "retrain-weekly": weekly.run_weekly_retraining,
    "validate-weekly": weekly.run_weekly_validation,
    "validation-history": weekly.validation_history,
    "label-queries": scoring.label_test_queries,
    "score-requests": score_requests,
    "answer-requests": answer_requests,
    "stream": run_stream,
    "history": run_history,
    "query": query,
}

# argparse settings for non-string parameters, keyed by type annotation.
ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser("shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **kwargs)
            else:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    default=parameter.default,
                    **kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = COMMANDS[args.pop("command")](spark, **args)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=120)
    elif isinstance(result, TrainingResult):
        print(f"Model saved in {result.model_dir}: {result.metrics}")
    elif result is not None:
        print(result)
