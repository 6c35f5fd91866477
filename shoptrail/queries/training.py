"""Model training, evaluation and inference. The SQL covers only columns that do not depend on training."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models.action_pairs import fit_pair_odds_ratios
from shoptrail.models.embeddings import EmbeddingRecommender
from shoptrail.models.intent import IntentClassifier
from shoptrail.models.masked import MaskedRecommender
from shoptrail.models.settings import EmbeddingSettings, IntentSettings, MaskedSettings
from shoptrail.operators.products import select_split
from shoptrail.operators.splits import select_earliest_sessions
from shoptrail.plans.intent import run_intent_flow, run_warehouse_intent_flow
from shoptrail.plans.recommender import run_embedding_sweep, run_recommender_flow
from shoptrail.plans.scoring import (
    score_masked_requests,
    score_product_requests,
    score_requests_with_fallback,
    score_intent_requests,
)
from shoptrail.plans.warehouse import register_landing_tables
from shoptrail.plans.weekly import run_weekly_retraining
from shoptrail.queries.intent import (
    ENCODE_REQUESTS_SQL,
    INTENT_DATASET_LOCAL_SQL,
    INTENT_DATASET_SQL,
    read_pair_counts,
)
from shoptrail.queries.products import (
    ALL_TOKENS_SQL,
    ITEM_VOCABULARY_SQL,
    KNOWN_WORDS_SQL,
    LEAVE_LAST_OUT_SQL,
    REQUEST_WORDS_SQL,
    chrono_split,
    rec_sessions,
)
from shoptrail.sources.catalog import Schema
from shoptrail.sources.datasets import read_dataset
from shoptrail.sources.scratch import materialize, new_scratch_path, unique_name


def train_classifier(
    spark: SparkSession, data_dir: str, settings: IntentSettings | None = None
) -> str:
    """Train a purchase classifier on the exported sessions, save it and return the model directory."""
    model_dir, run_id = _new_run_location(spark)
    labelled_sessions = materialize(read_pair_counts(spark, data_dir))
    IntentClassifier.train(
        labelled_sessions, settings or IntentSettings.load(spark), run_id
    ).save(spark, model_dir)
    return model_dir


def train_embeddings(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> EmbeddingRecommender:
    """Train product embeddings on the exported training sessions and save them."""
    train_sessions = select_earliest_sessions(rec_sessions(spark, data_dir))
    return EmbeddingRecommender.train(
        train_sessions,
        EmbeddingSettings.load(spark, settings_file),
        *_new_run_location(spark),
    )


def local_intent_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based intent flow and return each labelled session with its split and score."""
    return run_intent_flow(spark, data_dir, *_new_run_location(spark)).predictions


SEQUENCE_LENGTHS_SQL = (
    f"SELECT session_id_hash, y, len(x) AS seq_length FROM ({INTENT_DATASET_LOCAL_SQL})"
)


def warehouse_intent_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse intent flow and return each labelled session with its split and score."""
    schema = Schema.named_or_scratch(spark)
    result = run_warehouse_intent_flow(
        spark,
        register_landing_tables(schema, data_dir),
        schema.name,
        *_new_run_location(spark),
    )
    return result.predictions.drop("seq_length")


WAREHOUSE_LABELS_SQL = (
    f"SELECT session_id_hash, organization_id, y FROM ({INTENT_DATASET_SQL})"
)


def intent_ngram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the purchase odds ratio for each action bigram."""
    return fit_pair_odds_ratios(read_pair_counts(spark, data_dir))


def intent_early_stopping(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Train with early stopping on held-out loss, save the best epoch's weights and return the learning curve."""
    settings = replace(
        IntentSettings.load(spark, settings_file), stop_at_convergence=False
    )
    return IntentClassifier.load(
        spark, train_classifier(spark, data_dir, settings)
    ).learning_curve(spark)


def intent_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, then score every logged intent request with it."""
    requests = read_dataset(spark, data_dir, "intent_requests")
    scores = score_intent_requests(
        requests, train_classifier(spark, data_dir), new_scratch_path(spark, "scores")
    )
    return scores.select("request_id", "seq_length", "probability")


REQUEST_LENGTHS_SQL = (
    f"SELECT request_id, len(codes) AS seq_length FROM ({ENCODE_REQUESTS_SQL})"
)


def rec_embedding_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next-product flow with the embedding model and return the result for each validation session."""
    return run_recommender_flow(
        spark, data_dir, *_new_run_location(spark), model="embedding"
    ).predictions


READY_CASES_SQL = f"SELECT session_id_hash, target, status = 'ready' AS predicted FROM ({LEAVE_LAST_OUT_SQL})"


def rec_masked_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next-product flow with the masked model and return the result for each validation session."""
    return run_recommender_flow(
        spark, data_dir, *_new_run_location(spark), model="masked"
    ).predictions


SEEN_TARGETS_SQL = f"""
SELECT session_id_hash, target, target IN (SELECT product_sku_hash FROM ({ALL_TOKENS_SQL})) AS predicted
FROM ({LEAVE_LAST_OUT_SQL})"""


def product_embeddings(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Train a unit-length embedding for each frequent product. Co-viewed products get similar embeddings."""
    return train_embeddings(
        spark, data_dir, settings_file
    ).product_vectors.withColumnRenamed("vector", "embedding")


TOKEN_IDS_SQL = f"SELECT product_sku_hash, token_id FROM ({ITEM_VOCABULARY_SQL})"


def embedding_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare embedding hit rates across four hyperparameter configurations and identify the best."""
    return run_embedding_sweep(spark, data_dir, *_new_run_location(spark))


def rec_request_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save product embeddings, then score every logged recommendation request with them."""
    requests = read_dataset(spark, data_dir, "rec_requests")
    model_dir = train_embeddings(spark, data_dir).folder
    return score_product_requests(
        requests, model_dir, new_scratch_path(spark, "answers")
    ).drop("model_run")


CONTEXT_SIZES_SQL = f"SELECT request_id, least(known_words, 19) AS context_size FROM ({KNOWN_WORDS_SQL})"


def rec_answers_with_fallback(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Score each logged request with trained embeddings, falling back to random products if it has no known SKU."""
    requests = read_dataset(spark, data_dir, "rec_requests")
    model_dir = train_embeddings(spark, data_dir).folder
    return score_requests_with_fallback(
        requests, model_dir, new_scratch_path(spark, "answers"), seed
    ).drop("model_run")


ANSWER_SOURCES_SQL = f"SELECT *, if(context_size = 0, 'fallback', 'model') AS source FROM ({CONTEXT_SIZES_SQL})"


def masked_request_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the masked model, then predict the top 10 next products for every logged request."""
    train_sessions = select_split(chrono_split(spark, data_dir), "train")
    model = MaskedRecommender.train(
        train_sessions, MaskedSettings.load(spark), *_new_run_location(spark)
    )
    requests = read_dataset(spark, data_dir, "rec_requests")
    return score_masked_requests(
        requests, model.folder, new_scratch_path(spark, "answers")
    ).drop("model_run")


UNKNOWN_COUNTS_SQL = f"""
SELECT request_id, len(skus[-19:]) AS context_size, len([s FOR s IN skus[-19:] IF s NOT IN known]) AS unknown_count
FROM ({REQUEST_WORDS_SQL}), (SELECT list(product_sku_hash) AS known FROM ({ALL_TOKENS_SQL}))"""


def intent_retraining_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the intent model every week on all earlier events, and score that week's cart sessions with it."""
    return run_weekly_retraining(spark, data_dir, new_scratch_path(spark, "runs")).drop(
        "predicted", "model_run"
    )


def _new_run_location(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "runs"), unique_name("run")
