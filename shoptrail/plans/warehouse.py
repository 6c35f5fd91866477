"""Warehouse jobs: load exports into landing tables, build the seven models and validate them before use.

browsing_raw -> browsing_flattened -> distinct_events -+-> sessions -> cart_sessions
search_raw   -> search_flattened                       +-> session_stats
content_raw  -> content_flattened
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.events import distinct_events
from shoptrail.operators.flatten import (
    flatten_browsing,
    flatten_content,
    flatten_search,
)
from shoptrail.operators.landing import (
    DEFAULT_ORGANIZATION,
    land_browsing,
    land_content,
    land_search,
)
from shoptrail.operators.sessions import (
    cart_sessions,
    labelled_session_stats,
    session_stats_sql,
    sessions,
)
from shoptrail.plans.runs import Run
from shoptrail.quality.expectations import require_success
from shoptrail.quality.warehouse import build_gate_report, load_gate_suites
from shoptrail.sources.catalog import Schema
from shoptrail.sources.datasets import dataset_path
from shoptrail.sources.exports import export_paths, read_export
from shoptrail.sources.schemas import ORGANIZATION_ID, SCHEMAS

WAREHOUSE_FLOW = "warehouse"
EXPORT_FLOW = "export"
# Maps each uploaded table to the landing dataset that defines its schema.
UPLOADED_TABLES = {
    "browsing_train_raw": "browsing_raw",
    "search_train_raw": "search_raw",
    "sku_to_content_raw": "content_raw",
}


class LandingTables(NamedTuple):
    """The catalog names of the three landing tables."""

    browsing: str
    search: str
    content: str


def upload_exports(
    spark: SparkSession,
    data_dir: str,
    schema: str,
    organization_id: str = DEFAULT_ORGANIZATION,
    warehouse_dir: str | None = None,
    multiline: bool = False,
) -> LandingTables:
    """Create or replace the landing tables from the three CSV exports in ``data_dir``."""
    target_schema = Schema(spark, schema, warehouse_dir)
    browsing_df, search_df, content_df = (
        read_export(spark, path, name, multiline)
        for name, path in export_paths(data_dir).items()
    )
    landing_dfs = (
        land_browsing(browsing_df, organization_id),
        land_search(search_df, organization_id),
        land_content(content_df, organization_id).drop("item_vector", "image_vector"),
    )
    return LandingTables(*map(target_schema.store_table, UPLOADED_TABLES, landing_dfs))


def register_uploaded_tables(source_schema: Schema) -> LandingTables:
    """Return previously uploaded tables, re-registering them if the catalog did not persist across Spark sessions."""
    return LandingTables(
        *(
            source_schema.find_table(name, SCHEMAS[dataset])
            for name, dataset in UPLOADED_TABLES.items()
        )
    )


def register_landing_tables(target_schema: Schema, data_dir: str) -> LandingTables:
    """Register the Parquet landing datasets in ``data_dir`` as catalog tables."""
    names = UPLOADED_TABLES.values()
    return LandingTables(
        *(
            target_schema.attach_table(
                name, dataset_path(data_dir, name), SCHEMAS[name]
            )
            for name in names
        )
    )


def build_models(
    spark: SparkSession,
    sources: LandingTables,
    schema: str,
    warehouse_dir: str | None = None,
    model_schemas: Mapping[str, str] | None = None,
    run: Run | None = None,
) -> dict[str, str]:
    """Create or replace the seven models and return their catalog names.

    The two that shuffle all events are materialized as tables; the rest are views. Models are created
    in ``schema`` unless overridden in ``model_schemas``. If ``run`` is given, the tables are recorded
    as its steps, so a resumed run republishes them without recomputing.
    """
    table_names: dict[str, str] = {}

    def get_target_schema(model: str) -> Schema:
        return Schema(spark, (model_schemas or {}).get(model, schema), warehouse_dir)

    def create_view(model: str, query: str) -> None:
        table_names[model] = get_target_schema(model).publish_view(model, query)

    def create_table(
        model: str, transform: Callable[[DataFrame], DataFrame], source_model: str
    ) -> None:
        source_df = spark.table(table_names[source_model])
        if run is None:
            table_names[model] = get_target_schema(model).store_table(
                model, transform(source_df)
            )
        else:
            inputs = [sources.browsing, run.path_of(source_model)]
            table_names[model] = _run_table_step(
                run,
                get_target_schema(model),
                model,
                inputs,
                lambda: transform(source_df),
            )

    create_view("browsing_flattened", flatten_browsing.sql(sources.browsing))
    create_view("search_flattened", flatten_search.sql(sources.search))
    create_view("content_flattened", flatten_content.sql(sources.content))
    create_table("distinct_events", distinct_events, "browsing_flattened")
    create_view("session_stats", session_stats_sql(table_names["distinct_events"]))
    create_table("sessions", sessions, "distinct_events")
    create_view(
        "cart_sessions",
        f"SELECT * FROM {table_names['sessions']} WHERE add_action_count > 0",
    )
    return table_names


def validate_models(
    run: Run,
    models: Mapping[str, DataFrame],
    source_path: str,
    suite_dir: str | None = None,
) -> DataFrame:
    """Run the quality gate suites on the models built from ``source_path`` and write the results under the run.

    Raises ``DataQualityError`` after writing the results if any check failed.
    """
    suites = load_gate_suites(run.spark, suite_dir)
    results_df = run.read(
        run.dataset(
            "validate",
            "gate",
            [source_path, suites],
            lambda: build_gate_report(models, suites),
        )
    )
    require_success(results_df)
    return results_df


def run_export_flow(
    spark: SparkSession,
    browsing_csv: str,
    schema: str,
    output_dir: str,
    run_id: str,
    origin: str | None = None,
    organization_id: str = DEFAULT_ORGANIZATION,
    multiline: bool = False,
) -> DataFrame:
    """Build the cart sessions table from one shop's browsing export and return every session's statistics and label."""
    run = Run(spark, output_dir, EXPORT_FLOW, run_id, origin)
    target_schema = Schema(spark, schema, run.folder)

    def create_table(
        name: str, inputs: list, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        return spark.table(_run_table_step(run, target_schema, name, inputs, build_fn))

    landing_df = create_table(
        "browsing_train_raw",
        [browsing_csv, organization_id],
        lambda: land_browsing(
            read_export(spark, browsing_csv, "browsing_train", multiline),
            organization_id,
        ),
    )
    flattened_df = flatten_browsing(landing_df)
    events_df = create_table(
        "distinct_events",
        [run.path_of("browsing_train_raw")],
        lambda: distinct_events(flattened_df),
    )
    create_table(
        "cart_sessions",
        [run.path_of("distinct_events")],
        lambda: cart_sessions(events_df),
    )
    return labelled_session_stats(events_df).drop(ORGANIZATION_ID, "end_time")


def _run_table_step(
    run: Run,
    target_schema: Schema,
    name: str,
    inputs: list,
    build_fn: Callable[[], DataFrame],
) -> str:
    """Run a dataset step and register its output as a table, even if the step is skipped as already complete."""
    step = run.dataset(name, name, inputs, build_fn)
    return target_schema.attach_table(name, step.path, step.schema)
