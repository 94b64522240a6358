"""Warehouse table definitions: schemas, column defaults, partitioning, foreign keys and status predicates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

PHONE_SLOTS = range(1, 8)
PHONE_COLUMNS = tuple(
    f"{part}_{slot}" for slot in PHONE_SLOTS for part in ("area", "phone")
)

# Predicates on ``attempts``. Legacy statuses such as 'reprocess' match both FINISHED and OPEN: they are
# counted in reports, and they prevent their pair from being enqueued again.
FINISHED = "status NOT IN ('pending', 'processing')"
OPEN = "status NOT IN ('active', 'inactive')"
ANSWERED = "status <> 'pending' AND response_id IS NOT NULL"
IS_CHECK = "status IN ('active', 'inactive') AND unit_id IS NOT NULL"

# Predicates on ``staged_rows``.
VALID = "verdict = 'valid'"
WAITING = "verdict <=> 'valid' AND processed_at IS NULL"
HAS_PAIR = "tax_id IS NOT NULL AND unit IS NOT NULL"

# Predicate on ``imports``.
COMPLETED = "status = 'completed'"

_MANIFEST_RECORD_SCHEMA = """batch_id bigint, pos bigint, claimed_at timestamp_ntz, attempt_id bigint,
    tax_id string, unit string, status string"""
_RESULT_SCHEMA = """batch_id bigint, line_no bigint, received_at timestamp_ntz, tax_id string, unit string,
    partner_no string, flag string, error string"""
_EXCHANGE_FILE_SCHEMA = """path string, modified_micros bigint, size bigint, batch_id bigint, kind string,
    seen_at timestamp_ntz"""

SCHEMAS = {
    # Ingestion
    "contact_lines": "filename string, line_no bigint, line string",
    "quarantined_lines": "filename string, line_no bigint, reason string, line string",
    "imports": """id bigint, filename string, target_table string, total_rows bigint, rows_ok bigint,
        rows_failed bigint, status string, imported_by string, created_at timestamp_ntz,
        started_at timestamp_ntz, finished_at timestamp_ntz""",
    "file_contents": "filename string, content_hash string, original string, version bigint",
    "staged_rows": f"""id bigint, import_id bigint, row_idx bigint, raw_tax_id string, tax_id string,
        unit string, verdict string, reason string, processed_at timestamp_ntz, raw_name string,
        street string, city string, state string, postal_code string,
        {", ".join(f"{name} string" for name in PHONE_COLUMNS)}""",
    # Entities
    "customers": """id bigint, tax_id string, name string, birth_date date, vendor string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "units": """id bigint, customer_id bigint, unit string, enabled boolean, company string,
        created_at timestamp_ntz""",
    "phones": "id bigint, customer_id bigint, number bigint, kind string, created_at timestamp_ntz",
    "addresses": """id bigint, customer_id bigint, unit_id bigint, street string, city string, state string,
        postal_code string, created_at timestamp_ntz""",
    # Queue and history
    "attempts": """id bigint, customer_id bigint, unit_id bigint, response_id bigint, partner_no string,
        status string, extracted boolean, created_at timestamp_ntz, updated_at timestamp_ntz,
        extracted_at timestamp_ntz""",
    "attempt_sources": "attempt_id bigint, import_id bigint, row_idx bigint",
    "responses": "id bigint, message string, status string",
    # Lookups
    "manifest_records": _MANIFEST_RECORD_SCHEMA,
    "lookup_results": _RESULT_SCHEMA,
    "lookup_pages": "page_id bigint, tax_id string, unit string, fetched_at timestamp_ntz, html string",
    "service_replies": """id bigint, tax_id string, unit string, try_no bigint, outcome string,
        partner_no string, flag string, error string""",
    "held_results": _RESULT_SCHEMA,
    "accepted_files": f"{_EXCHANGE_FILE_SCHEMA}, row_count bigint",
    "rejected_files": f"{_EXCHANGE_FILE_SCHEMA}, reason string",
    "watched_claims": _MANIFEST_RECORD_SCHEMA,
    "archived_manifests": f"batch_ts string, {_MANIFEST_RECORD_SCHEMA}",
    "archived_results": f"batch_ts string, {_RESULT_SCHEMA}",
    "result_log": """batch_id bigint, line_no bigint, tax_id string, unit string, outcome string,
        attempt_id bigint, result_id bigint, pos bigint, row_hash bigint""",
    "cycle_log": """started_at timestamp_ntz, version bigint, claimed bigint, active bigint, inactive bigint,
        unresolved bigint, released bigint, pending_after bigint, processing_after bigint""",
    "claim_alerts": "batch_id bigint, pos bigint, attempt_id bigint, deadline timestamp_ntz",
    # Reports
    "daily_agg": """day date, status string, message string, response_status string, company string,
        vendor string, origin string, qty bigint""",
    "coverage_agg": """import_id bigint, filename string, loaded_on date, pairs bigint,
        pairs_processed bigint, pct_coverage decimal(12,2)""",
    "file_agg": """import_id bigint, filename string, loaded_on date, rows_ok bigint,
        customers_processed bigint, customers_active bigint, customers_inactive bigint, customers_new bigint,
        pairs bigint, pairs_processed bigint, pairs_active bigint, pairs_inactive bigint,
        new_processed bigint, new_active bigint, new_inactive bigint""",
    "pair_status": """customer_id bigint, unit_id bigint, attempt_id bigint, status string, partner_no string,
        checked_at timestamp_ntz, checks bigint, active_checks bigint""",
}

# Default values, as SQL expressions, for columns missing from new rows. ``created_at`` and ``updated_at``
# default to the job timestamp, and all other columns to null.
DEFAULTS = {
    "attempts": {"status": "'pending'", "response_id": "4", "extracted": "false"},
    "units": {"enabled": "true"},
    "imports": {
        "total_rows": "0",
        "rows_ok": "0",
        "rows_failed": "0",
        "status": "'pending'",
    },
    "staged_rows": {"verdict": "'new'"},
}

# In the two largest tables, daily jobs only update these rows. All other rows are in the 'closed' phase.
OPEN_ROW_CONDITIONS = {"attempts": OPEN, "staged_rows": WAITING}
OPEN_PHASES = {
    "attempts": ("pending", "processing", "parked"),
    "staged_rows": ("waiting",),
}

# Number of ids per range partition. Must not change once a warehouse exists.
IDS_PER_RANGE = 250_000

# Number of imports per range partition; must not change either. Most imports are too small to justify their own file.
IMPORTS_PER_RANGE = 1000

# Types of the derived partition columns, which are not part of the table schemas.
PARTITION_TYPES = {
    "phase": "string",
    "queued_on": "date",
    "id_range": "bigint",
    "import_range": "bigint",
}

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("units", "customer_id", "customers"),
    ("phones", "customer_id", "customers"),
    ("addresses", "customer_id", "customers"),
    ("addresses", "unit_id", "units"),
    ("attempts", "customer_id", "customers"),
    ("attempts", "unit_id", "units"),
    ("attempts", "response_id", "responses"),
    ("staged_rows", "import_id", "imports"),
)


def columns(table: str) -> dict[str, str]:
    """Return a mapping of the table's column names to their types, in schema order."""
    tokens = [token.rstrip(",") for token in SCHEMAS[table].split()]
    return dict(zip(tokens[::2], tokens[1::2]))


def import_range(import_id: str = "import_id") -> str:
    """Return SQL that buckets the SQL expression ``import_id`` into ranges of ``IMPORTS_PER_RANGE``."""
    return f"{import_id} DIV {IMPORTS_PER_RANGE}"


def partition_columns(table: str) -> dict[str, str]:
    """Return a mutable table's partition columns as SQL expressions. Updates rewrite only the affected partitions.

    The queue is partitioned by id range, and pending attempts also by day. A claim takes the oldest attempts, so it
    drains the earliest day partitions and rewrites little else, even when the claimed ids are scattered.
    """
    phase = f"CASE WHEN NOT ({FINISHED}) THEN status WHEN {OPEN} THEN 'parked' ELSE 'closed' END"
    partition_specs = {
        "attempts": {
            "phase": phase,
            "queued_on": "if(status = 'pending', date(updated_at), NULL)",
            "id_range": f"if({OPEN}, id DIV {IDS_PER_RANGE}, NULL)",
        },
        "staged_rows": {
            "phase": f"if({WAITING}, 'waiting', 'closed')",
            "import_range": import_range(),
        },
        "imports": {"id_range": f"id DIV {IDS_PER_RANGE}"},
        "pair_status": {"id_range": f"unit_id DIV {IDS_PER_RANGE}"},
    }
    return partition_specs.get(table, {})


def conform_to_schema(
    rows: DataFrame, table: str, now: datetime | None = None
) -> DataFrame:
    """Project and cast ``rows`` to the table's schema, filling missing columns with their defaults."""
    column_exprs = dict(DEFAULTS.get(table, {}))
    if now is not None:
        column_exprs |= dict.fromkeys(
            ("created_at", "updated_at"), f"'{now.isoformat()}'"
        )
    column_exprs |= {name: name for name in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in columns(table).items()
        )
    )


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, which the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(1).filter("false"), table)
