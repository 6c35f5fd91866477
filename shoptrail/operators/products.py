"""Product sessions: sequences of viewed products used for recommender training and inference."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
)

from shoptrail.functions.arrays import drop_last
from shoptrail.functions.text import split_words
from shoptrail.sources.schemas import EPOCH_MS, SESSION_ID, SKU

# Model inputs have 20 positions: up to 19 recent products, plus one for the prediction target.
INPUT_LENGTH = 20
CONTEXT_LENGTH = INPUT_LENGTH - 1


def detail_events(browsing: DataFrame) -> DataFrame:
    """Select the session ID, SKU and timestamp of each product detail view."""
    return browsing.filter(col("product_action") == "detail").select(
        SESSION_ID, SKU, EPOCH_MS
    )


def build_product_sessions(
    detail_views: DataFrame, min_length: int = 3, max_length: int = INPUT_LENGTH
) -> DataFrame:
    """Return ``start_ms`` and time-ordered ``skus`` for each session whose view count is within bounds.

    Keeping ``max_length + 1`` views is enough to detect an oversized session. Spark applies that limit
    before the shuffle, so a crawler session contributes a few rows per map task instead of causing skew.
    """
    views = detail_views.dropna(subset=[SESSION_ID, EPOCH_MS]).filter(col(SKU) != "")
    position = row_number().over(Window.partitionBy(SESSION_ID).orderBy(EPOCH_MS, SKU))
    capped_views = views.withColumn("place", position).filter(
        col("place") <= max_length + 1
    )
    sessions = capped_views.groupBy(SESSION_ID).agg(
        F.min(EPOCH_MS).alias("start_ms"),
        sort_array(collect_list(struct("place", SKU)))[SKU].alias("skus"),
        count("*").alias("views"),
    )
    return sessions.filter(col("views").between(min_length, max_length)).drop("views")


def key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a row: every column except ``skus``."""
    return [column for column in df.columns if column != "skus"]


def select_split(split_sessions: DataFrame, split: str) -> DataFrame:
    """Select the ID and ``skus`` of the sessions in the given split."""
    return split_sessions.filter(col("split") == split).select(SESSION_ID, "skus")


def hold_out_last(sessions: DataFrame) -> DataFrame:
    """Build test cases with each session's last product as ``target`` and the preceding ones as ``skus``."""
    target = element_at("skus", -1).alias("target")
    return sessions.select(SESSION_ID, target, drop_last(col("skus")).alias("skus"))


def extract_request_products(
    requests: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Deduplicate recommendation requests and parse their ``skus``, oldest first and without truncation."""
    distinct_requests = requests.select(
        "request_id", *passthrough_columns, "session_text"
    ).distinct()
    return distinct_requests.withColumn("skus", split_words(col("session_text"))).drop(
        "session_text"
    )


def replicate_sessions(sessions: DataFrame, copies: int) -> DataFrame:
    """Replicate each session ``copies`` times, adding a 1-based ``copy_number``."""
    if copies < 1:
        raise ValueError("At least one copy is needed")
    return sessions.withColumn("copy_number", explode(sequence(lit(1), lit(copies))))


def sessions_to_sentences(sessions: DataFrame, copies: int = 1) -> DataFrame:
    """Convert sessions to a text corpus with one space-separated ``sentence`` per session and copy."""
    sentence = array_join("skus", " ").alias("sentence")
    return replicate_sessions(sessions, copies).select(
        SESSION_ID, "copy_number", sentence
    )
