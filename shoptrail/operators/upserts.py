"""Incremental upserts that merge each new batch of landing rows into stored tables.

Regardless of batch boundaries or arrival order, each table ends up equal to a full recompute over
all rows. Merges are idempotent per batch id, so an interrupted merge can safely be retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_seconds, when

from shoptrail.operators.batch_table import BatchTable
from shoptrail.operators.events import (
    SESSION_TIME_KEYS,
    SESSION_KEYS,
    EVENT_TIME,
    distinct_events,
)
from shoptrail.operators.flatten import flatten_browsing
from shoptrail.operators.skew import join_lookup_table
from shoptrail.sources import files
from shoptrail.sources.schemas import ORGANIZATION_ID, SCHEMAS, SKU
from shoptrail.sources.scratch import materialize

CATALOGUE_SCHEMA = """
    organization_id string, product_sku_hash string, ingestion_timestamp timestamp, metadata string,
    first_ingested timestamp"""
EVENT_SCHEMA = """
    session_id_hash string, server_timestamp timestamp, organization_id string, event_type string,
    product_action string, product_sku_hash string, hashed_url string, normalized_action string"""
STATS_SCHEMA = """
    session_id_hash string, organization_id string, start_time timestamp, end_time timestamp,
    session_time bigint, session_action_count bigint, add_action_count bigint"""


class CurrentCatalogue:
    """The latest record for each product. Rows with a null SKU, organization or timestamp go to ``rejected``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = BatchTable(
            spark,
            files.join(base_dir, "catalogue"),
            CATALOGUE_SCHEMA,
            [ORGANIZATION_ID, SKU],
        )
        self.rejected = BatchTable(
            spark, files.join(base_dir, "catalogue_rejected"), SCHEMAS["content_raw"]
        )

    def merge(self, batch_df: DataFrame, batch_id: int | str) -> None:
        """Upsert a batch of products. Timestamp ties are broken by the greatest ``metadata`` value."""
        if self.table.has_batch(batch_id):
            return
        ingested_at = col("ingestion_timestamp_epoch_ms")
        is_valid = (
            col(SKU).isNotNull()
            & col(ORGANIZATION_ID).isNotNull()
            & ingested_at.isNotNull()
        )
        self.rejected.commit(batch_id, batch_df.filter(~is_valid))

        incoming_df = batch_df.filter(is_valid).select(
            ORGANIZATION_ID,
            SKU,
            ingested_at.alias("ingestion_timestamp"),
            "metadata",
            ingested_at.alias("first_ingested"),
        )
        existing_df = materialize(
            self.table.matching(incoming_df.select(*self.table.key), self.table.key)
        )
        latest = F.max(struct("ingestion_timestamp", "metadata"))
        merged_df = (
            incoming_df.unionByName(existing_df)
            .groupBy(ORGANIZATION_ID, SKU)
            .agg(
                latest.alias("latest"), F.min("first_ingested").alias("first_ingested")
            )
            .select(ORGANIZATION_ID, SKU, "latest.*", "first_ingested")
        )
        self.table.commit(batch_id, merged_df, retired=existing_df)


class CurrentEvents:
    """Deduplicated events from all batches merged so far."""

    def __init__(self, spark: SparkSession, base_dir: str):
        key_columns = [*SESSION_TIME_KEYS, "event_type"]
        self.table = BatchTable(
            spark,
            files.join(base_dir, "distinct_events"),
            EVENT_SCHEMA,
            key_columns,
            EVENT_TIME,
        )

    def merge(self, batch_df: DataFrame, batch_id: int | str) -> None:
        """Merge a batch, deduplicating against stored events with the same session and timestamp.

        A late-arriving product event replaces the stored page view; a late-arriving page view is dropped.
        """
        if self.table.has_batch(batch_id):
            return
        incoming_df = materialize(distinct_events(flatten_browsing(batch_df)))
        incoming_keys_df = incoming_df.select(
            *SESSION_TIME_KEYS, col("event_type").alias("challenger")
        )
        matched_df = self.table.matching(incoming_keys_df, SESSION_TIME_KEYS)
        conflicts_df = materialize(
            matched_df.filter(col("event_type") != col("challenger"))
        )
        keep_existing = col("event_type") < col("challenger")
        inserts_df = join_lookup_table(
            incoming_df,
            conflicts_df.filter(keep_existing).select(*SESSION_TIME_KEYS).distinct(),
            SESSION_TIME_KEYS,
            "left_anti",
        )
        self.table.commit(
            batch_id,
            inserts_df,
            retired=conflicts_df.filter(~keep_existing).drop("challenger"),
        )


class CurrentSessionStats:
    """Per-session statistics, updated incrementally from the events each batch inserts or retires."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.events = CurrentEvents(spark, base_dir)
        self.table = BatchTable(
            spark, files.join(base_dir, "session_stats"), STATS_SCHEMA, SESSION_KEYS
        )

    def merge(self, batch_df: DataFrame, batch_id: int | str) -> None:
        """Merge the events, then apply every event batch not yet reflected in the statistics."""
        self.events.merge(batch_df, batch_id)
        for pending_batch_id in self.events.table.batch_ids()[
            len(self.table.batch_ids()) :
        ]:
            self._apply(self.events.table.changes(pending_batch_id), pending_batch_id)

    def _apply(self, changes_df: DataFrame, batch_id: str) -> None:
        """Apply event changes as deltas, which avoids rereading earlier events even for affected sessions."""
        sign = when(col("retired"), -1).otherwise(1)
        deltas_df = changes_df.select(
            *SESSION_KEYS,
            col(EVENT_TIME).alias("start_time"),
            col(EVENT_TIME).alias("end_time"),
            sign.alias("session_action_count"),
            when(col("normalized_action") == "add", sign)
            .otherwise(0)
            .alias("add_action_count"),
        )
        existing_df = materialize(
            self.table.matching(deltas_df.select(*SESSION_KEYS), SESSION_KEYS)
        )
        start_time = F.min("start_time")
        end_time = F.max("end_time")
        updated_df = (
            deltas_df.unionByName(existing_df.drop("session_time"))
            .groupBy(*SESSION_KEYS)
            .agg(
                start_time.alias("start_time"),
                end_time.alias("end_time"),
                (unix_seconds(end_time) - unix_seconds(start_time)).alias(
                    "session_time"
                ),
                F.sum("session_action_count").alias("session_action_count"),
                F.sum("add_action_count").alias("add_action_count"),
            )
        )
        self.table.commit(batch_id, updated_df, retired=existing_df)
