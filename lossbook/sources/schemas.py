"""Explicit schemas for the raw feeds. No types are inferred, and business dates remain strings."""

LOADED_AT = "_loaded_at"

# Columns and types of each feed, in file order. The first column is the record ID.
FEED_COLUMNS = {
    "product_lines": {
        "product_line_code": "string",
        "product_line_name": "string",
        "line_of_business": "string",
        "target_loss_ratio": "decimal(5,3)",
        "is_active": "boolean",
    },
    "customers": {
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "state_code": "string",
        "date_of_birth": "string",
        "customer_since": "string",
        "customer_type": "string",
        LOADED_AT: "timestamp_ntz",
    },
    "policies": {
        "policy_id": "string",
        "policy_number": "string",
        "customer_id": "string",
        "product_line_code": "string",
        "effective_date": "string",
        "expiration_date": "string",
        "annual_premium_cents": "bigint",
        "coverage_limit_cents": "bigint",
        "deductible_cents": "bigint",
        "policy_status": "string",
        "sales_channel": "string",
        LOADED_AT: "timestamp_ntz",
    },
    "policy_changes": {
        "change_id": "string",
        "policy_id": "string",
        "change_effective_date": "string",
        "change_type": "string",
        "new_annual_premium_cents": "bigint",
        "new_coverage_limit_cents": "bigint",
        "new_deductible_cents": "bigint",
        LOADED_AT: "timestamp_ntz",
    },
    "premiums": {
        "premium_id": "string",
        "policy_id": "string",
        "installment_number": "int",
        "coverage_start_date": "string",
        "coverage_end_date": "string",
        "written_premium_cents": "bigint",
        LOADED_AT: "timestamp_ntz",
    },
    "claims": {
        "claim_id": "string",
        "claim_number": "string",
        "policy_id": "string",
        "loss_date": "string",
        "reported_date": "string",
        "claim_status": "string",
        "cause_of_loss": "string",
        "case_reserve_cents": "bigint",
        "closed_date": "string",
        LOADED_AT: "timestamp_ntz",
    },
    "claim_payments": {
        "payment_id": "string",
        "claim_id": "string",
        "payment_date": "string",
        "payment_type": "string",
        "amount_cents": "bigint",
        LOADED_AT: "timestamp_ntz",
    },
}

FEEDS = tuple(FEED_COLUMNS)

# Feeds that have a load timestamp and may deliver the same record more than once.
VERSIONED_FEEDS = tuple(
    feed for feed, columns in FEED_COLUMNS.items() if LOADED_AT in columns
)

# Maps each child feed to its parent. The foreign key has the same name as the parent's ID column.
PARENT_FEEDS = {
    "policies": "customers",
    "policy_changes": "policies",
    "premiums": "policies",
    "claims": "policies",
    "claim_payments": "claims",
}

# Schema for inbound text files, one row per line.
FILE_LINES_SCHEMA = "file_name string, line_number bigint, line_text string"

# Fraud investigation outcomes, one row per investigation. They are read from the same location as
# the feeds, but only the fraud model uses them.
INVESTIGATIONS = "claim_investigations"
SOURCE_COLUMNS = FEED_COLUMNS | {
    INVESTIGATIONS: {
        "investigation_id": "bigint",
        "claim_id": "string",
        "decided_date": "date",
        "outcome": "string",
    }
}


def feed_schema(feed: str) -> str:
    """Return the feed's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SOURCE_COLUMNS[feed].items())


def id_column(feed: str) -> str:
    return next(iter(FEED_COLUMNS[feed]))
