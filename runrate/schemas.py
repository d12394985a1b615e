"""Explicit schemas for the input tables, and accepted values for categorical columns.

Schemas are never inferred: an all-digit id must remain a string, and schema drift should fail at
read time.
"""

from collections.abc import Mapping


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# The billing export's columns, in CSV file order.
RAW_COLUMNS = {
    "account_id": "bigint",
    "subscription_id": "string",
    "subscription_quantity": "int",
    "subscription_deal_close_date": "date",
    "subscription_product_line": "string",
    "subscription_status": "string",
    "subscription_start_date": "date",
    "subscription_end_date": "date",
    "subscription_arr_usd": "double",
}

# Maps each staged column, in schema order, to its raw source column.
STAGED_FROM_RAW = {
    "account_id": "account_id",
    "subscription_id": "subscription_id",
    "subscription_quantity": "subscription_quantity",
    "deal_close_date": "subscription_deal_close_date",
    "start_date": "subscription_start_date",
    "end_date": "subscription_end_date",
    "product_line": "subscription_product_line",
    "status": "subscription_status",
    "arr_usd": "subscription_arr_usd",
}
STAGED_COLUMNS = {staged: RAW_COLUMNS[raw] for staged, raw in STAGED_FROM_RAW.items()}

RAW_SCHEMA = to_ddl(RAW_COLUMNS)
STAGED_SCHEMA = to_ddl(STAGED_COLUMNS)

TABLE_SCHEMAS = {
    "raw_subscriptions": RAW_SCHEMA,
    "subscription_extracts": f"extract_date date, {RAW_SCHEMA}",
    "subscription_csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "subscription_changes": (
        f"change_id bigint, op string, changed_at timestamp, received_at timestamp, {RAW_SCHEMA}"
    ),
    "subscription_fixes": (
        "fix_id bigint, subscription_id string, submitted_at timestamp, decision string, "
        "new_start_date date, new_end_date date, new_arr_usd double, note string"
    ),
    "accounts": (
        "account_id bigint, parent_account_id bigint, account_name string, segment string, "
        "sales_region string"
    ),
}

# Common grouping and join keys.
ACCOUNT_KEY = ("account_id",)
ACCOUNT_LINE_KEY = ("account_id", "product_line")
SUBSCRIPTION_KEY = ("subscription_id",)

# Accepted values for product_line, status, change_category and segment.
PRODUCT_LINES = ("Desktop", "Verify", "Web")
STATUSES = ("active", "expired")
CHANGE_CATEGORIES = (
    "new",
    "upgrade",
    "downgrade",
    "churn",
    "reactivation",
    "no_change",
)
SEGMENTS = ("small", "mid_market", "enterprise")
