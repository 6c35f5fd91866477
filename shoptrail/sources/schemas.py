"""Explicit schemas for all input datasets, so readers never need schema inference."""

SESSION_ID = "session_id_hash"
ORGANIZATION_ID = "organization_id"
SKU = "product_sku_hash"
EPOCH_MS = "server_timestamp_epoch_ms"

EXPORT_NAMES = ("browsing_train", "search_train", "sku_to_content")

SCHEMAS = {
    # Export files from a single shop.
    "browsing_train": """
        session_id_hash string, event_type string, product_action string, product_sku_hash string,
        server_timestamp_epoch_ms bigint, hashed_url string""",
    "search_train": """
        session_id_hash string, server_timestamp_epoch_ms bigint, product_skus_hash string,
        query_vector string""",
    "sku_to_content": """
        product_sku_hash string, description_vector string, image_vector string, price_bucket string""",
    # Warehouse landing tables: typed keys and one JSON payload.
    "browsing_raw": """
        session_id_hash string, server_timestamp_epoch_ms timestamp, organization_id string,
        raw_browsing_event string""",
    "search_raw": """
        session_id_hash string, server_timestamp_epoch_ms timestamp, organization_id string,
        query_string string, raw_search_event string""",
    "content_raw": """
        product_sku_hash string, ingestion_timestamp_epoch_ms timestamp, organization_id string,
        metadata string""",
    # Inputs for scoring.
    "intent_test_queries": """
        query_id bigint,
        query_events array<struct<
            event_type: string, product_action: string, product_sku_hash: string,
            server_timestamp_epoch_ms: bigint>>""",
    "intent_requests": "request_id bigint, received_at timestamp, session_text string",
    "rec_requests": "request_id bigint, received_at timestamp, session_text string",
    # Model serving logs.
    "prediction_events": """
        feedback_id bigint, logged_at timestamp, model_name string, seq_length int,
        predicted_label boolean""",
    "feedback_events": "feedback_id bigint, logged_at timestamp, true_label boolean",
}
