"""Run streaming jobs by name. Each reads incoming files and stores its table and checkpoint in one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.models.recommenders import load_recommender
from shoptrail.operators.upserts import (
    CurrentCatalogue,
    CurrentEvents,
    CurrentSessionStats,
)
from shoptrail.sources import files
from shoptrail.streaming.carts import CartOutcomes
from shoptrail.streaming.checks import StreamChecks
from shoptrail.streaming.feedback import join_feedback_stream
from shoptrail.streaming.io import (
    read_csv_stream,
    run_available_now,
    read_parquet_stream,
)
from shoptrail.streaming.serving import create_intent_log, create_recommendation_log
from shoptrail.streaming.warehouse import upsert_stream, land_browsing_stream


def run_stream(
    spark: SparkSession,
    job: str,
    inbox_dir: str,
    output_dir: str,
    model_dir: str | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job once on the available data, or at the trigger interval ``every``, such as '10 minutes'.

    Supported jobs are landing, events, session-stats, catalogue, checks, carts, feedback and, given a
    ``model_dir``, intent-scores and recommendations. Parquet input is read from
    ``<inbox_dir>/<dataset name>``; the landing job reads CSV from ``<inbox_dir>/browsing_train.csv``.
    Results are written to ``<output_dir>/<job>/table``.
    """
    writer = _build_stream_writer(
        spark, job, inbox_dir, files.join(output_dir, job), model_dir
    )
    if every is None:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=every).start().awaitTermination()


def _build_stream_writer(
    spark: SparkSession, job: str, inbox_dir: str, job_dir: str, model_dir: str | None
) -> DataStreamWriter:
    table_path = files.join(job_dir, "table")
    checkpoint = files.join(job_dir, "checkpoint")

    def read_input(dataset: str) -> DataFrame:
        return read_parquet_stream(spark, files.join(inbox_dir, dataset), dataset)

    match job:
        case "landing":
            browsing = read_csv_stream(
                spark, files.join(inbox_dir, "browsing_train.csv"), "browsing_train"
            )
            return land_browsing_stream(browsing, table_path, checkpoint)
        case "events":
            return upsert_stream(
                read_input("browsing_raw"), CurrentEvents(spark, table_path), checkpoint
            )
        case "session-stats":
            return upsert_stream(
                read_input("browsing_raw"),
                CurrentSessionStats(spark, table_path),
                checkpoint,
            )
        case "catalogue":
            return upsert_stream(
                read_input("content_raw"),
                CurrentCatalogue(spark, table_path),
                checkpoint,
            )
        case "checks":
            return StreamChecks(spark, table_path).follow(
                read_input("browsing_train"), checkpoint
            )
        case "carts":
            return CartOutcomes(spark, table_path).follow(
                read_input("browsing_train"), checkpoint
            )
        case "feedback":
            return join_feedback_stream(
                read_input("prediction_events"),
                read_input("feedback_events"),
                table_path,
                checkpoint,
            )
        case "intent-scores" if model_dir:
            return create_intent_log(spark, table_path, model_dir).follow(
                read_input("intent_requests"), checkpoint
            )
        case "recommendations" if model_dir:
            prediction_log = create_recommendation_log(
                spark, table_path, load_recommender(spark, model_dir)
            )
            return prediction_log.follow(read_input("rec_requests"), checkpoint)
    raise ValueError(f"The stream job {job!r} is unknown or needs a model folder")
