"""DuckDB SQL equivalents of the queries in ``queries.upkeep``."""

from holdercheck.queries.common_sql import count, trim
from holdercheck.queries.lookups_sql import APPLIED_RESULTS
from holdercheck.queries.reports_sql import REPORTED_ATTEMPTS
from holdercheck.schemas import columns

REPORT_VIOLATIONS = f"""
WITH covered AS {REPORTED_ATTEMPTS}, odd AS (FROM covered WHERE status NOT IN ('active', 'inactive'))
SELECT 'empty_message' AS check_name, count(*) AS violations
FROM covered WHERE {trim("message")} = '' AND response_status <> 'pending'
UNION ALL SELECT 'day_sum', count(DISTINCT day) FROM odd
UNION ALL SELECT 'unmapped_status', count(DISTINCT status) FROM odd
UNION ALL SELECT 'total_row', 0
UNION ALL SELECT 'missing_response', count(*) FROM attempts WHERE status <> 'pending' AND response_id IS NULL
"""

_RECONCILIATION_COUNTS = f"{count('reported')} AS report_qty, count(*) AS base_qty, -{count('NOT reported')} AS difference"
RECONCILIATION = f"""
WITH base AS MATERIALIZED (
    SELECT a.status, updated_at, message, r.id IS NOT NULL AND a.status <> 'processing' AS reported
    FROM attempts a LEFT JOIN responses r ON r.id = response_id
    WHERE a.status <> 'pending' AND response_id IS NOT NULL)
SELECT 'overall' AS level, 'all' AS value, {_RECONCILIATION_COUNTS} FROM base
UNION ALL SELECT 'status', status, {_RECONCILIATION_COUNTS} FROM base GROUP BY 2
UNION ALL SELECT 'day', strftime(updated_at, '%Y-%m-%d'), {_RECONCILIATION_COUNTS} FROM base GROUP BY 2
UNION ALL SELECT 'month', strftime(updated_at, '%Y-%m'), {_RECONCILIATION_COUNTS} FROM base GROUP BY 2
UNION ALL SELECT 'message', coalesce({trim("message")}, '(none)'), {_RECONCILIATION_COUNTS} FROM base GROUP BY 2
"""


def _unique_violations_sql(target: str) -> str:
    table, key = target.split(".")
    key_columns = key.split("+")
    return f"""SELECT 'unique' AS kind, '{target}' AS target,
                      count(*) - count(DISTINCT ({", ".join(key_columns)})) AS violations
               FROM {table} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key_columns)}"""


def _constraint_violations_sql(
    constraint_type: str, target: str, condition: str
) -> str:
    return f"SELECT '{constraint_type}', '{target}', count(*) FROM {target.split('.')[0]} WHERE {condition.format(target)}"


def _foreign_key_violations_sql(target: str, parent_table: str) -> str:
    return _constraint_violations_sql(
        "foreign",
        target,
        f"{{0}} IS NOT NULL AND {{0}} NOT IN (SELECT id FROM {parent_table})",
    )


CONSTRAINT_VIOLATIONS = "\nUNION ALL ".join(
    [
        _unique_violations_sql("customers.tax_id"),
        _unique_violations_sql("units.customer_id+unit"),
        _unique_violations_sql("phones.customer_id+number"),
        _unique_violations_sql("addresses.unit_id+postal_code"),
        _unique_violations_sql("imports.filename"),
        *(
            _foreign_key_violations_sql(f"{table}.customer_id", "customers")
            for table in ("units", "phones", "addresses", "attempts")
        ),
        _foreign_key_violations_sql("addresses.unit_id", "units"),
        _foreign_key_violations_sql("attempts.unit_id", "units"),
        _foreign_key_violations_sql("attempts.response_id", "responses"),
        _foreign_key_violations_sql("staged_rows.import_id", "imports"),
        _constraint_violations_sql("not_null", "customers.tax_id", "{} IS NULL"),
        _constraint_violations_sql("not_null", "units.unit", "{} IS NULL"),
        _constraint_violations_sql("not_null", "attempts.customer_id", "{} IS NULL"),
        _constraint_violations_sql("not_null", "attempts.status", "{} IS NULL"),
        _constraint_violations_sql(
            "domain",
            "attempts.status",
            "{} NOT IN ('pending', 'processing', 'active', 'inactive')",
        ),
        _constraint_violations_sql(
            "domain",
            "imports.status",
            "{} NOT IN ('pending', 'processing', 'completed', 'failed')",
        ),
        _constraint_violations_sql(
            "domain",
            "staged_rows.verdict",
            "{} NOT IN ('new', 'valid', 'invalid', 'skipped')",
        ),
        _constraint_violations_sql("width", "customers.tax_id", "length({}) > 11"),
        _constraint_violations_sql("width", "customers.name", "length({}) > 255"),
        _constraint_violations_sql("width", "units.unit", "length({}) > 10"),
        _constraint_violations_sql("width", "staged_rows.unit", "length({}) > 10"),
        _constraint_violations_sql("width", "staged_rows.raw_name", "length({}) > 255"),
        _constraint_violations_sql("width", "attempts.partner_no", "length({}) > 20"),
    ]
)

REPAIRED_STATUSES = """
SELECT 'attempts' AS table_name, id, status AS old_status, if(response_id IS NULL, 'pending', 'excluded') AS new_status
FROM attempts WHERE status = 'exclude' OR status <> 'pending' AND response_id IS NULL
UNION ALL SELECT 'responses', id, status, 'excluded' FROM responses WHERE status = 'exclude'
"""

MERGED_CATALOG = """
WITH standard(id, message, status) AS (
    VALUES (1::BIGINT, 'Installation active', 'active'), (2, 'Installation inactive', 'inactive'),
           (3, 'Not the current holder', 'inactive'), (4, 'Awaiting processing', 'pending'))
SELECT s.*, CASE WHEN r.id IS NULL THEN 'inserted'
                 WHEN r.message = s.message AND r.status = s.status THEN 'unchanged' ELSE 'updated' END AS change
FROM standard s LEFT JOIN responses r ON r.id = s.id
UNION ALL SELECT id, message, status, 'unchanged' FROM responses WHERE id NOT IN (SELECT id FROM standard)
"""

DELETED_CUSTOMER_ROWS = """
WITH erased AS (SELECT id FROM customers WHERE tax_id = '00000000000' OR vendor = 'vendor5'),
owned AS (
    SELECT 'customers' AS table_name, id, id AS customer_id, NULL AS unit_id FROM customers
    UNION ALL SELECT 'units', id, customer_id, NULL FROM units
    UNION ALL SELECT 'phones', id, customer_id, NULL FROM phones
    UNION ALL SELECT 'attempts', id, customer_id, unit_id FROM attempts
    UNION ALL SELECT 'addresses', id, customer_id, unit_id FROM addresses)
SELECT table_name, id, if(customer_id IN (FROM erased), 'deleted', 'unit nulled') AS action
FROM owned
WHERE customer_id IN (FROM erased) OR unit_id IN (SELECT id FROM units WHERE customer_id IN (FROM erased))
"""


def _changed_cells_sql(table: str) -> str:
    """Build SQL for a cell-level diff between ``table`` and ``final_<table>``."""
    cast_templates = {"timestamp_ntz": "strftime({}, '%Y-%m-%d %H:%M:%S')"}
    return "\nUNION ALL ".join(
        f"""SELECT '{table}' AS table_name, id, '{name}' AS column_name,
               CASE WHEN a.id IS NULL THEN 'inserted' WHEN b.id IS NULL THEN 'deleted' ELSE 'updated' END AS change,
               {cast_templates.get(dtype, "{}::VARCHAR").format(f"a.{name}")} AS old_value,
               {cast_templates.get(dtype, "{}::VARCHAR").format(f"b.{name}")} AS new_value
            FROM {table} a FULL JOIN final_{table} b USING (id) WHERE a.{name} IS DISTINCT FROM b.{name}"""
        for name, dtype in columns(table).items()
    )


_UNIT_ID_AFTER_DELETE = "if(unit_id IN (SELECT id FROM units SEMI JOIN erased USING (customer_id)), NULL, unit_id) AS unit_id"
_NORMALIZED_STATUS = "if(status = 'exclude', 'excluded', status)"
PREVIEWED_CELLS = f"""
WITH recorded AS MATERIALIZED ({APPLIED_RESULTS}),
history AS (
    SELECT a.* REPLACE (coalesce(r.status, a.status) AS status, coalesce(r.updated_at, a.updated_at) AS updated_at)
    FROM attempts a LEFT JOIN recorded r USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change), false AS extracted, updated_at AS created_at, updated_at AS extracted_at
    FROM recorded WHERE change = 'result'),
erased AS (SELECT id AS customer_id FROM customers WHERE tax_id = '00000000000' OR vendor = 'vendor5'),
final_customers AS (FROM customers ANTI JOIN erased ON customer_id = id),
final_units AS (FROM units ANTI JOIN erased USING (customer_id)),
final_phones AS (FROM phones ANTI JOIN erased USING (customer_id)),
final_addresses AS (SELECT * REPLACE ({_UNIT_ID_AFTER_DELETE}) FROM addresses ANTI JOIN erased USING (customer_id)),
final_attempts AS MATERIALIZED (
    SELECT * REPLACE ({_UNIT_ID_AFTER_DELETE}, if(response_id IS NULL, 'pending', {_NORMALIZED_STATUS}) AS status)
    FROM history ANTI JOIN erased USING (customer_id)),
final_responses AS (SELECT * REPLACE ({_NORMALIZED_STATUS} AS status) FROM responses)
{" UNION ALL ".join(map(_changed_cells_sql, ("customers", "units", "phones", "addresses", "attempts", "responses")))}
"""

PURGED_ROWS = """
WITH gone_units AS (SELECT id FROM units WHERE NOT enabled),
gone_responses AS (SELECT id FROM responses WHERE status NOT IN ('active', 'inactive', 'pending')),
gone_imports AS (SELECT id FROM imports WHERE status <> 'completed')
SELECT 'units' AS table_name, id, 'deleted' AS action FROM gone_units
UNION ALL SELECT 'responses', id, 'deleted' FROM gone_responses
UNION ALL SELECT 'imports', id, 'deleted' FROM gone_imports
UNION ALL SELECT 'staged_rows', id, 'deleted' FROM staged_rows WHERE import_id IN (FROM gone_imports)
UNION ALL SELECT 'addresses', id, 'unit nulled' FROM addresses WHERE unit_id IN (FROM gone_units)
UNION ALL SELECT 'attempts', id,
                 CASE WHEN u AND r THEN 'both nulled' WHEN u THEN 'unit nulled' ELSE 'response nulled' END
FROM (SELECT id, unit_id IN (FROM gone_units) AS u, response_id IN (FROM gone_responses) AS r FROM attempts)
WHERE u OR r
"""

FILTERED_RECONCILIATION = """
WITH base AS (
    SELECT a.updated_at::DATE AS day, company, unnest(['day', 'company', 'both']) AS kind,
           a.status = 'processing' OR response_id NOT IN (SELECT id FROM responses) AS omitted
    FROM attempts a LEFT JOIN units u ON u.id = a.unit_id WHERE a.status <> 'pending' AND response_id IS NOT NULL)
SELECT kind, if(kind = 'company', NULL, day) AS day, if(kind = 'day', NULL, company) AS company,
       count(*) FILTER (NOT omitted) AS report_qty, count(*) AS base_qty, -count(*) FILTER (omitted) AS difference,
       count(*) FILTER (omitted) AS left_out, true AS ok
FROM base WHERE kind = 'day' OR base.company IS NOT NULL GROUP BY 1, 2, 3
"""
