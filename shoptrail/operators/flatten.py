"""Flatten the JSON payloads of landing tables into columns.

Projections are defined as SQL strings so that DataFrames and catalog views can share them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoptrail.functions.text import sql_literal, round_to_integer_sql

# Matches JSON numbers that a parser would reformat: those with a fraction or exponent, and negative zero.
_LOSSY_NUMBER_PATTERN = (
    r"(?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
)
# Matches everything up to the next such number used as a field value, skipping quoted strings.
_UP_TO_LOSSY_NUMBER_PATTERN = rf"""\G((?:[^"':]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+:\s*+)"""


class PayloadFlattener:
    """Parses a JSON column into ``payload``, then applies a sequence of SQL select lists."""

    def __init__(self, column: str, fields: str, *select_lists: Sequence[str]):
        self.select_lists = [
            [
                "*",
                f"{_parse_object_sql(column, fields, _quote_numbers_sql(column))} AS payload",
            ],
            *select_lists,
        ]

    def __call__(self, df: DataFrame) -> DataFrame:
        """Flatten a landing DataFrame, returning one row per input row."""
        for select_list in self.select_lists:
            df = df.selectExpr(*select_list)
        return df

    def sql(self, table: str) -> str:
        """Return the equivalent SQL query over ``table``."""
        query = f"SELECT * FROM {table}"
        for select_list in self.select_lists:
            query = f"SELECT {', '.join(select_list)} FROM ({query})"
        return query


def _parse_object_sql(column: str, fields: str, payload_sql: str | None = None) -> str:
    """Build SQL that parses a payload's top-level fields, yielding null unless it is exactly one JSON object.

    Single and double quotes are accepted. ``from_json`` ignores trailing content, so the payload (or its
    preprocessed form, ``payload_sql``) is parsed as the first of two array elements. The second is a
    sentinel holding the payload's hash, which a payload that closes the array early cannot forge.
    """
    checksum = f"xxhash64({column})"
    wrapped = (
        f"""concat('[', {payload_sql or column}, ',{{"_seal":', {checksum}, '}}]')"""
    )
    elements = f"from_json({wrapped}, 'array<struct<{fields}, _seal: string>>')"
    is_valid = f"size(parsed) = 2 AND parsed[1]._seal = string({checksum})"
    return f"transform(array({elements}), parsed -> IF({is_valid}, parsed[0], NULL))[0]"


def _quote_numbers_sql(column: str) -> str:
    """Build SQL that quotes numbers that would otherwise be parsed as doubles. Few payloads need the rewrite."""
    quoted = f"""regexp_replace({column}, {sql_literal(f"{_UP_TO_LOSSY_NUMBER_PATTERN}({_LOSSY_NUMBER_PATTERN})")}, '$1"$2"')"""
    return f"""IF({column} RLIKE {sql_literal(rf":\s*+{_LOSSY_NUMBER_PATTERN}")}, {quoted}, {column})"""


# Digit-only ranks are valid quoted or unquoted. Other formats, such as 3.0, are valid only as JSON numbers.
_RANK_SQL = f"""
    CASE WHEN translate(payload.rank, '0123456789', '') = '' THEN try_cast(nullif(payload.rank, '') AS int)
         WHEN {_parse_object_sql("raw_search_event", "rank: double")}.rank % 1 = 0
         THEN try_cast(try_cast(payload.rank AS double) AS int) END"""

_EVENT_KEYS = [
    "session_id_hash",
    "organization_id",
    "server_timestamp_epoch_ms AS server_timestamp",
]

flatten_browsing = PayloadFlattener(
    "raw_browsing_event",
    "event_type: string, product_action: string, product_sku_hash: string, hashed_url: string",
    [
        *_EVENT_KEYS,
        "payload.event_type",
        "payload.product_action",
        "payload.product_sku_hash",
        "payload.hashed_url",
    ],
)

# Spark cannot prune fields of a wrapped payload, so jobs that need no SKU or URL use this narrower schema.
flatten_actions = PayloadFlattener(
    "raw_browsing_event",
    "event_type: string, product_action: string",
    [*_EVENT_KEYS, "payload.event_type", "payload.product_action"],
)

flatten_search = PayloadFlattener(
    "raw_search_event",
    "product_sku_hash: string, rank: string, query_vector: string",
    [
        *_EVENT_KEYS,
        "query_string",
        "payload.product_sku_hash",
        f"{_RANK_SQL} AS rank",
        "payload.query_vector",
    ],
)

flatten_content = PayloadFlattener(
    "metadata",
    "item_vector: array<string>, image_vector: array<string>, price_bucket: string",
    [
        "*",
        "try_cast(payload.item_vector AS array<double>) AS item_values",
        "try_cast(payload.image_vector AS array<double>) AS image_values",
    ],
    [
        "product_sku_hash",
        "organization_id",
        "ingestion_timestamp_epoch_ms AS ingestion_timestamp",
        "to_json(item_values) AS item_vector",
        "to_json(image_values) AS image_vector",
        f"{round_to_integer_sql('payload.price_bucket')} AS price_bucket",
        "item_values",
        "image_values",
    ],
)
