"""Data quality checks on each micro-batch of browsing events, with daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.times import utc_date
from shoptrail.operators.batch_table import BatchTable
from shoptrail.operators.sequences import intent_events
from shoptrail.quality.expectations import run_suite, load_suite
from shoptrail.sources.schemas import EPOCH_MS
from shoptrail.streaming.io import for_each_batch

# Row-level checks, whose counts can be summed across batches.
ROW_CHECKS = ("not_null", "in_set", "at_least", "between")
# Column aliases used in check names. Other columns keep their own names.
SHORT_NAMES = {"session_id_hash": "session", "product_action": "action"}
RESULT_SCHEMA = (
    "batch_id bigint, event_date date, check_name string, n bigint, n_unexpected bigint"
)


class StreamChecks:
    """Persisted per-batch results of the intent suite's row-level checks. Failed checks do not stop the stream."""

    def __init__(self, spark: SparkSession, path: str, suite_dir: str | None = None):
        suite = load_suite(spark, "intent", "browsing_train", suite_dir)
        self.suite = [
            expectation
            for expectation in suite
            if expectation["expectation"] in ROW_CHECKS
        ]
        self.table = BatchTable(spark, path, RESULT_SCHEMA)

    def follow(self, browsing: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer that validates exported browsing events."""
        return for_each_batch(browsing, self.check_batch, checkpoint, self.table)

    def check_batch(self, browsing: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch and idempotently commit its counts per UTC date and check."""
        events = intent_events(browsing).withColumn(
            "event_date", utc_date(col(EPOCH_MS))
        )
        results = run_suite(events, self.suite, by=["event_date"]).replace(
            SHORT_NAMES, subset="column_name"
        )
        check_name_col = concat_ws("_", "column_name", "expectation").alias(
            "check_name"
        )
        batch_id_col = lit(batch_id).cast("bigint").alias("batch_id")
        self.table.commit(
            batch_id,
            results.select(
                batch_id_col, "event_date", check_name_col, "n", "n_unexpected"
            ),
        )

    def daily_totals(self) -> DataFrame:
        """Return row and failure counts per date and check across all committed batches."""
        failure_count = F.sum("n_unexpected")
        totals = (
            F.sum("n").alias("n"),
            failure_count.alias("n_unexpected"),
            (failure_count == 0).alias("success"),
        )
        return self.table.read().groupBy("event_date", "check_name").agg(*totals)
