"""DuckDB SQL fragments shared by the query modules. All timestamps are naive UTC."""

TRADE_COLUMNS_SQL = (
    "operation_id, person_name, symbol, timestamp, exchange, currency, price, operation"
)
STORED_TRADE_COLUMNS_SQL = TRADE_COLUMNS_SQL.replace(
    "exchange", "nullif(exchange, '') AS exchange"
)
SIDE_TABLE_EXPR = (
    "CASE operation WHEN 'sale' THEN 'sales' WHEN 'purchase' THEN 'purchases' END"
)
HAS_SIDE = "operation IN ('sale', 'purchase')"
HAS_VALID_PRICE = "(isfinite(price) AND price > 0)"


def to_utc_sql(column: str) -> str:
    """Return SQL that converts a timestamp to naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def window_start_sql(column: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned tumbling window containing a timestamp."""
    return f"make_timestamp(floor(epoch({column}) / {seconds})::BIGINT * {seconds} * 1000000)"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that strictly parses a wire-format timestamp, yielding NULL if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    matches_format = (
        f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    )
    return (
        f"CASE WHEN {matches_format} THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"
    )


def parse_price_sql(expr: str) -> str:
    """Return SQL that casts a JSON number string to DOUBLE, yielding NULL if invalid."""
    pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def decoded_cte(source: str = "trade_messages") -> str:
    """Build the ``decoded`` CTE: messages with trade columns and the JSON object as ``body``."""
    return f"""decoded AS (
        SELECT *, body ->> 'operation_id' AS operation_id, body ->> 'person_name' AS person_name,
               body ->> 'symbol' AS symbol, {parse_timestamp_sql("(body ->> 'timestamp')")} AS timestamp,
               body ->> 'exchange' AS exchange, body ->> 'currency' AS currency,
               {parse_price_sql("(body ->> 'price')")} AS price, body ->> 'operation' AS operation,
               {window_start_sql("arrival_time", 100)} AS batch_start
        FROM (
            SELECT *, CASE WHEN json_valid(payload) THEN
                          CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
            FROM {source}
        )
    )"""


def deduped_cte(source: str = "feed", condition: str = "true") -> str:
    """Build the ``kept`` CTE: the latest row per batch and operation ID."""
    return f"""kept AS (
        SELECT batch_start, sequence_number, {STORED_TRADE_COLUMNS_SQL} FROM {source} WHERE {condition}
        QUALIFY row_number() OVER (
            PARTITION BY batch_start, operation_id
            ORDER BY timestamp DESC NULLS LAST, sequence_number DESC
        ) = 1
    )"""


def upserted_cte(
    name: str = "upserted", onto_bronze: bool = False, batches: str = "true"
) -> str:
    """Build a CTE for the table state after upserting the selected batches of ``kept``."""
    unmatched_bronze_sql = f"""
        UNION ALL SELECT {STORED_TRADE_COLUMNS_SQL} FROM bronze AS stored WHERE NOT EXISTS (
            SELECT 1 FROM kept WHERE kept.operation_id = stored.operation_id AND {batches}
        )"""
    return f"""{name} AS (
        SELECT {TRADE_COLUMNS_SQL} FROM kept WHERE {batches}
        QUALIFY operation_id IS NULL
            OR batch_start = max(batch_start) OVER (PARTITION BY operation_id)
        {unmatched_bronze_sql if onto_bronze else ""}
    )"""


def gold_counts_sql(trades_table: str) -> str:
    """Return SQL that computes the gold counts per side and exchange from a trades table."""
    return f"""
        SELECT {SIDE_TABLE_EXPR} AS gold_table, nullif(exchange, '') AS exchange,
               count(*) AS count_operations
        FROM {trades_table} WHERE {HAS_SIDE} GROUP BY 1, 2"""


BRONZE_CTE = f"bronze AS (SELECT * REPLACE ({to_utc_sql('timestamp')} AS timestamp) FROM bronze_trades)"

SILVER_CTE = f"""silver AS (
    SELECT * REPLACE ({to_utc_sql("timestamp")} AS timestamp, nullif(exchange, '') AS exchange) FROM (
        SELECT 'sales' AS silver_table, {TRADE_COLUMNS_SQL} FROM silver_sales
        UNION ALL SELECT 'purchases', {TRADE_COLUMNS_SQL} FROM silver_purchases
    )
)"""

FEED_CTE = f"""feed AS (
    SELECT * REPLACE (
               {parse_timestamp_sql("timestamp")} AS timestamp, {to_utc_sql("arrival_time")} AS arrival_time
           ),
           {window_start_sql("arrival_time", 100)} AS batch_start
    FROM trade_feed
)"""

QUOTES_CTE = f"""{BRONZE_CTE}, quotes AS (
    SELECT * FROM bronze WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND {HAS_VALID_PRICE}
)"""

LISTINGS_CTE = """listed AS (
    SELECT * FROM listings
    QUALIFY listing_id = max(listing_id) OVER (PARTITION BY symbol, valid_from)
)"""
