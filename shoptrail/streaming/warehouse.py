"""Streaming ingestion into the warehouse: landing tables, deduplicated events and session statistics."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.operators.landing import land_browsing
from shoptrail.operators.upserts import (
    CurrentCatalogue,
    CurrentEvents,
    CurrentSessionStats,
)
from shoptrail.sources import files
from shoptrail.streaming.io import for_each_batch, write_parquet_stream


def land_browsing_stream(
    browsing: DataFrame,
    table_path: str,
    checkpoint: str,
    organization_id: str | None = None,
) -> DataStreamWriter:
    """Return a stream writer that appends exported browsing events to a landing table under one organization ID.

    The ID defaults to a random UUID and is stored with the checkpoint. A restarted stream reuses
    the stored ID and rejects a different one.
    """
    spark = browsing.sparkSession
    org_id_path = files.join(checkpoint, "organization.json")
    if not files.exists(spark, org_id_path):
        files.write_json(spark, org_id_path, organization_id or str(uuid.uuid4()))
    stored_org_id = files.read_json(spark, org_id_path)
    if organization_id not in (None, stored_org_id):
        raise ValueError(
            f"This stream lands events of organization {stored_org_id}, not of {organization_id}"
        )
    return write_parquet_stream(
        land_browsing(browsing, stored_org_id), table_path, checkpoint
    )


def upsert_stream(
    landing_df: DataFrame,
    target: CurrentEvents | CurrentSessionStats | CurrentCatalogue,
    checkpoint: str,
) -> DataStreamWriter:
    """Return a stream writer that merges each micro-batch of landing rows into ``target``.

    The persisted tables are the only state, so there is no watermark and no output is delayed.
    """
    first_target = target.events if isinstance(target, CurrentSessionStats) else target
    return for_each_batch(landing_df, target.merge, checkpoint, first_target.table)
