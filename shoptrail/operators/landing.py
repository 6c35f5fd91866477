"""Convert shop exports to landing rows with typed keys, an organization ID and a JSON payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, struct, to_json

from shoptrail.functions.text import parse_sku_list, parse_vector
from shoptrail.functions.times import epoch_to_timestamp
from shoptrail.functions.vectors import vector_digest
from shoptrail.sources.schemas import EPOCH_MS, ORGANIZATION_ID, SESSION_ID, SKU

# Organization ID used for ingestion when none is provided.
DEFAULT_ORGANIZATION = "00000000-0000-4000-8000-000000000001"
# The catalogue export has no timestamp, so its load time defaults to 2021-06-05 01:19:47 UTC.
CATALOGUE_LOAD_EPOCH = 1622855987


def land_browsing(
    events: DataFrame, organization_id: str = DEFAULT_ORGANIZATION
) -> DataFrame:
    """Build one landing row per exported browsing event."""
    fields = {
        name: col(name) for name in ("event_type", "product_action", SKU, "hashed_url")
    }
    return events.select(
        *_event_keys(organization_id),
        _build_payload(**fields).alias("raw_browsing_event")
    )


def land_search(
    searches: DataFrame, organization_id: str = DEFAULT_ORGANIZATION
) -> DataFrame:
    """Build one landing row per search result, ranked from 1, or a placeholder row if a search has no results.

    The export has no query text, so queries are identified by a digest of the query vector.
    """
    hashed = searches.withColumn(
        "query_string", vector_digest(parse_vector(col("query_vector")))
    )
    results = posexplode_outer(parse_sku_list(col("product_skus_hash"))).alias(
        "place", SKU
    )
    payload = _build_payload(
        product_sku_hash=col(SKU),
        rank=(col("place") + 1).cast("string"),
        query=col("query_string"),
        query_vector=col("query_vector"),
    )
    return hashed.select("*", results).select(
        *_event_keys(organization_id), "query_string", payload.alias("raw_search_event")
    )


def land_content(
    products: DataFrame,
    organization_id: str = DEFAULT_ORGANIZATION,
    load_epoch: int = CATALOGUE_LOAD_EPOCH,
) -> DataFrame:
    """Build one landing row per product, with the parsed item and image vectors appended as columns."""
    parsed = products.select(
        SKU,
        parse_vector(col("description_vector")).alias("item_vector"),
        parse_vector(col("image_vector")).alias("image_vector"),
        coalesce("price_bucket", lit("")).alias("price_bucket"),
    )
    return parsed.select(
        SKU,
        epoch_to_timestamp(lit(load_epoch)).alias("ingestion_timestamp_epoch_ms"),
        lit(organization_id).alias(ORGANIZATION_ID),
        to_json(struct("item_vector", "image_vector", "price_bucket")).alias(
            "metadata"
        ),
        "item_vector",
        "image_vector",
    )


def _event_keys(organization_id: str) -> list[Column]:
    timestamp = epoch_to_timestamp(col(EPOCH_MS)).alias(EPOCH_MS)
    return [col(SESSION_ID), timestamp, lit(organization_id).alias(ORGANIZATION_ID)]


def _build_payload(**fields: Column) -> Column:
    """Serialize string fields as a JSON object, replacing nulls with '' so that every key is present."""
    return to_json(
        struct(*(coalesce(value, lit("")).alias(key) for key, value in fields.items()))
    )
