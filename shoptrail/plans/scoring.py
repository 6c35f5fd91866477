"""Batch scoring with saved models. Each job writes to a new path and returns the written data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, size

from shoptrail.models.intent import IntentClassifier
from shoptrail.models.masked import MaskedRecommender
from shoptrail.models.recommenders import load_recommender
from shoptrail.models.saved import SavedRecommender
from shoptrail.operators.products import extract_request_products
from shoptrail.operators.recommend import TOP_K, random_recommendations
from shoptrail.quality.expectations import DataQualityError
from shoptrail.sources.exports import read_test_queries
from shoptrail.sources.scratch import store

logger = logging.getLogger(__name__)


def label_test_queries(
    spark: SparkSession, queries_json: str, model_dir: str, output_path: str
) -> DataFrame:
    """Label unfinished sessions as purchase (1) or abandonment (0) and write the labels as JSON lines.

    Raises ``DataQualityError`` unless every query has exactly one prediction.
    """
    queries_df = read_test_queries(spark, queries_json)
    labels_df = IntentClassifier.load(spark, model_dir).label_queries(queries_df)
    labels_df.write.json(output_path)
    written_df = spark.read.schema(labels_df.schema).json(output_path)
    combined_df = queries_df.select("query_id", lit(1).alias("asked")).unionByName(
        written_df, allowMissingColumns=True
    )
    counts_df = combined_df.groupBy("query_id").agg(
        count("asked").alias("asked"), count("label").alias("answered")
    )
    if mismatch := counts_df.filter("asked != 1 OR answered != 1").first():
        raise DataQualityError(
            f"Query {mismatch.query_id} occurs {mismatch.asked} times and has {mismatch.answered} labels"
        )
    return written_df


def score_intent_requests(
    requests_df: DataFrame, model_dir: str, output_path: str
) -> DataFrame:
    """Write the purchase probability for each distinct request, tagged with ``model_run``."""
    classifier = IntentClassifier.load(requests_df.sparkSession, model_dir)
    scores_df = classifier.score_requests(
        requests_df.select("request_id", "session_text").distinct()
    )
    return _write_predictions(scores_df, classifier.run_id, output_path)


def score_product_requests(
    requests_df: DataFrame, model_dir: str, output_path: str, k: int = TOP_K
) -> DataFrame:
    """Write the top ``k`` products for each distinct request, tagged with ``model_run``."""
    recommender = _require_usable_model(
        load_recommender(requests_df.sparkSession, model_dir)
    )
    return _write_predictions(
        recommender.recommend(extract_request_products(requests_df), k),
        recommender.run_id,
        output_path,
    )


def score_masked_requests(
    requests_df: DataFrame, model_dir: str, output_path: str, k: int = TOP_K
) -> DataFrame:
    """Like ``score_product_requests`` for a masked model, adding the count of out-of-vocabulary products."""
    recommender = _require_usable_model(
        MaskedRecommender(requests_df.sparkSession, model_dir)
    )
    return _write_predictions(
        recommender.predict(extract_request_products(requests_df), k),
        recommender.run_id,
        output_path,
    )


def score_requests_with_fallback(
    requests_df: DataFrame,
    model_dir: str,
    output_path: str,
    seed: int = 0,
    k: int = TOP_K,
) -> DataFrame:
    """Write recommendations for each distinct request, using random in-vocabulary products if the model has none.

    ``source`` is 'model' or 'fallback'. Logs the number of requests served by the model.
    """
    recommender = _require_usable_model(
        load_recommender(requests_df.sparkSession, model_dir)
    )
    predictions_df = store(
        recommender.recommend(extract_request_products(requests_df), k).drop("scores")
    )
    model_df = predictions_df.filter(size("recommended") > 0).withColumn(
        "source", lit("model")
    )
    fallback_df = random_recommendations(
        predictions_df.filter(size("recommended") == 0), recommender.vocabulary, k, seed
    )
    combined_df = model_df.unionByName(
        fallback_df.withColumns({"context_size": lit(0), "source": lit("fallback")})
    )
    written_df = _write_predictions(
        combined_df.select("request_id", "context_size", "source", "recommended"),
        recommender.run_id,
        output_path,
    )
    served_count, request_count = written_df.agg(
        count_if(col("source") == "model"), count("*")
    ).first()
    logger.info(
        "The model of run %s answered %d of %d requests",
        recommender.run_id,
        served_count,
        request_count,
    )
    return written_df


def _require_usable_model[Model: SavedRecommender](recommender: Model) -> Model:
    if not recommender.vocabulary.size:
        raise ValueError(f"The model in {recommender.folder} knows no products")
    return recommender


def _write_predictions(predictions_df: DataFrame, run_id: str, path: str) -> DataFrame:
    output_df = predictions_df.withColumn("model_run", lit(run_id))
    output_df.write.parquet(path)
    return predictions_df.sparkSession.read.schema(output_df.schema).parquet(path)
