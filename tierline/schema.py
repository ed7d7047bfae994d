"""Event schemas and allowed values."""

# The event types and countries that the silver layer accepts.
EVENT_TYPES = ("page_view", "add_to_cart", "purchase", "search", "login")
COUNTRIES = ("US", "CA", "IN", "GB")

# Fields that must be non-null in every stored event.
CORE_FIELDS = ("event_id", "user_id", "event_type", "event_ts")

# Lineage metadata added to every event during extraction.
LINEAGE_FIELDS = ("_extract_ts", "_request_id", "_source")

# The extraction's base URL, which distinguishes batches from different endpoints on the same date.
ENDPOINT_COLUMN = "_endpoint"

TIME_FIELDS = ("event_ts", "ingest_ts")

# Optional fields parsed into typed columns by default. Callers can declare their own instead.
OPTIONAL_FIELDS = {
    "page": "string",
    "product_id": "bigint",
    "search_text": "string",
    "device": "struct<id:string,app_version:string,tags:array<string>>",
}

EVENT_FIELDS = {
    "event_id": "string",
    "user_id": "string",
    "event_type": "string",
    "event_ts": "timestamp",
    "ingest_ts": "timestamp",
    "country": "string",
    "platform": "string",
    "value": "double",
}

# The bronze and silver schema. `dt` is the requested batch date and `event_date` is
# the UTC date on which the event occurred; they differ for late-arriving events.
STORED_FIELDS = {
    **EVENT_FIELDS,
    **OPTIONAL_FIELDS,
    **dict.fromkeys(LINEAGE_FIELDS, "string"),
    "dt": "date",
    "event_date": "date",
}

GOLD_KEYS = ("event_date", "country", "platform")
GOLD_FIELDS = {
    "event_date": "date",
    "country": "string",
    "platform": "string",
    "events": "bigint",
    "rows_with_user_id": "bigint",
    "purchases": "bigint",
    "revenue": "double",
}

# Sort keys for a user's events. The order is deterministic because event IDs are unique within a batch.
EVENT_ORDER = ("event_ts", "event_id", "dt")

Fields = dict[str, str]


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(fields: Fields) -> str:
    """Format field names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in fields.items()
    )
