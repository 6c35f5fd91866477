"""Shared fixtures for the Spark session and input datasets."""

import random
import statistics
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.session import build_session
from shoptrail.sources.schemas import SCHEMAS
from tests.support import data_dir

# Non-nullable columns, and datasets that must not contain duplicate rows.
REQUIRED_COLUMNS = {
    "sku_to_content": {"product_sku_hash"},
    "intent_test_queries": {"query_id"},
    "intent_requests": {"request_id", "received_at"},
    "rec_requests": {"request_id", "received_at"},
    "prediction_events": {"feedback_id", "logged_at", "model_name"},
    "feedback_events": {"feedback_id", "logged_at"},
}
UNIQUE_KEY_DATASETS = {"sku_to_content", "intent_test_queries"}
# Field overrides that turn an event into an add-to-cart, so the crawler's session counts as a cart session.
CRAWLER_ADD_EVENT = {
    "browsing_train": {"event_type": "event_product", "product_action": "add"},
    "browsing_raw": {
        "raw_browsing_event": '{"event_type": "event_product", "product_action": "add"}'
    },
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks once. Its non-UTC time zone must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[4,2]", settings)


@pytest.fixture
def as_if_huge(spark):
    """Force the query plans used for very large data: no partition coalescing, skewed keys, minimal broadcasting."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.shoptrail.broadcastBytes": "2500",
        "spark.shoptrail.smallInputBytes": "0",
        "spark.shoptrail.heavyKeyRows": "20",
        "spark.shoptrail.unprunedProducts": "0",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing four weeks of sample traffic."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory, sample_dir):
    """Write a shuffled copy of the sample data with injected nulls, duplicates and crawler add-to-cart events."""
    output_dir = tmp_path_factory.mktemp("dirty")
    rng = random.Random(7)
    for name in SCHEMAS:
        source = pq.read_table(Path(sample_dir) / f"{name}.parquet")
        rows = source.to_pylist()
        nullable_cols = [
            column
            for column in source.column_names
            if column not in REQUIRED_COLUMNS.get(name, ())
        ]
        for row in rows:
            # Seed from the row's content so duplicate requests and predictions stay identical.
            row_rng = random.Random(repr(row))
            if row_rng.random() < 0.1:
                row[row_rng.choice(nullable_cols)] = None
        if name in CRAWLER_ADD_EVENT:
            crawler_session_id = statistics.mode(source["session_id_hash"].to_pylist())
            rows += [
                row | CRAWLER_ADD_EVENT[name]
                for row in rows
                if row["session_id_hash"] == crawler_session_id
            ][:5]
        if name not in UNIQUE_KEY_DATASETS:
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    """Write an empty Parquet file for each dataset, preserving its schema."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(Path(sample_dir) / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
