"""DuckDB SQL equivalents of the queries in ``queries.reports``."""

from holdercheck.queries.common_sql import (
    FINISHED,
    count,
    divide_half_up,
    percent_label,
    trim,
)

_ACTIVE = count("status = 'active'")
_INACTIVE = count("status = 'inactive'")
_DISTINCT_PAIR_COUNT = "count(DISTINCT (tax_id, unit)) FILTER (WHERE verdict = 'valid' AND tax_id IS NOT NULL AND unit IS NOT NULL)"
_DISTINCT_TAX_ID_COUNT = "count(DISTINCT tax_id) FILTER (WHERE verdict = 'valid')"

REPORTED_ATTEMPTS = f"""(
    SELECT a.*, a.updated_at::DATE AS day, r.message, r.status AS response_status
    FROM attempts a JOIN responses r ON r.id = a.response_id WHERE a.{FINISHED})"""


def _daily_summary_sql(relation: str) -> str:
    return f"""
    SELECT label AS day, total, active, {percent_label("active", "total")} AS pct_active,
           inactive, {percent_label("inactive", "total")} AS pct_inactive
    FROM (SELECT day::VARCHAR AS label, count(*) AS total, {_ACTIVE} AS active, {_INACTIVE} AS inactive
          FROM {relation} GROUP BY day
          UNION ALL
          SELECT 'Total', count(*), {_ACTIVE}, {_INACTIVE} FROM {relation} HAVING count(DISTINCT day) > 1)"""


def _message_distribution_sql(relation: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY qty DESC, message) AS place
    FROM (SELECT {trim("message")} AS message, count(*) AS qty
          FROM {relation} WHERE message IS NOT NULL AND response_status <> 'pending' GROUP BY 1)"""


def _file_allocation_sql(
    imports_table: str = "imports",
    staging_table: str = "staged_rows",
    attempts_table: str = "attempts",
) -> str:
    def allocation_sql(condition: str) -> str:
        return f"coalesce({divide_half_up(f'pairs * (SELECT count(*) FROM {attempts_table} WHERE {condition})', 'all_pairs')}, 0)"

    return f"""(
    SELECT *, {allocation_sql(FINISHED)} AS pairs_processed, {allocation_sql("status = 'active'")} AS pairs_active,
           {allocation_sql("status = 'inactive'")} AS pairs_inactive
    FROM (SELECT i.id AS import_id, i.filename, i.created_at::DATE AS loaded_on, coalesce(i.rows_ok, 0) AS rows_ok,
                 {_DISTINCT_TAX_ID_COUNT} AS tax_ids, {_DISTINCT_PAIR_COUNT} AS pairs, sum({_DISTINCT_PAIR_COUNT}) OVER () AS all_pairs
          FROM {imports_table} i LEFT JOIN {staging_table} s ON s.import_id = i.id
          WHERE i.status = 'completed' GROUP BY 1, 2, 3, 4))"""


def file_report_sql(*tables: str) -> str:
    """Build the per-file report query over the given imports, staging and attempts tables (default: the stored ones)."""
    return f"""
    SELECT import_id, filename, loaded_on::VARCHAR AS loaded_on, rows_ok, pairs, pairs_processed,
           greatest(pairs - pairs_processed, 0) AS pairs_pending,
           pairs_active, {percent_label("pairs_active", "pairs_processed")} AS pct_active,
           pairs_inactive, {percent_label("pairs_inactive", "pairs_processed")} AS pct_inactive
    FROM {_file_allocation_sql(*tables)}"""


DAILY_TABLE = f"""
SELECT day, status, message, response_status, NULL::VARCHAR AS company, NULL::VARCHAR AS vendor,
       NULL::VARCHAR AS origin, count(*) AS qty
FROM {REPORTED_ATTEMPTS} GROUP BY 1, 2, 3, 4
"""

DAILY_SUMMARY = _daily_summary_sql(REPORTED_ATTEMPTS)

MESSAGE_DISTRIBUTION = _message_distribution_sql(REPORTED_ATTEMPTS)

UNMAPPED_STATUSES = f"""
SELECT status, count(*) AS qty, min(day) AS first_day, max(day) AS last_day
FROM {REPORTED_ATTEMPTS} WHERE status NOT IN ('active', 'inactive') GROUP BY status
"""

_OPTION_AGGREGATES = "count(DISTINCT day) AS days, count(*) AS agg_rows, coalesce(sum(qty), 0)::BIGINT AS qty"
FILTER_OPTIONS = f"""
WITH daily AS ({DAILY_TABLE})
SELECT 'day' AS kind, day::VARCHAR AS value, day::VARCHAR AS label, {_OPTION_AGGREGATES} FROM daily GROUP BY day
UNION ALL SELECT 'month', strftime(day, '%Y-%m'), strftime(day, '%m/%Y'), {_OPTION_AGGREGATES} FROM daily GROUP BY 2, 3
UNION ALL SELECT 'all', 'all', 'all', {_OPTION_AGGREGATES} FROM daily
"""

REPORT_PAGES = f"""
SELECT report, (n - 1) // size + 1 AS page, (n - 1) % size + 1 AS place, label, qty
FROM (SELECT 'summary' AS report, 20 AS size, row_number() OVER (ORDER BY day) AS n, day AS label, total AS qty
      FROM ({DAILY_SUMMARY})
      UNION ALL SELECT 'messages', 12, place, message, qty FROM ({MESSAGE_DISTRIBUTION})
      UNION ALL SELECT 'files', 10, row_number() OVER (ORDER BY created_at::DATE DESC, id DESC), filename,
                       coalesce(rows_ok, 0)
      FROM imports WHERE status = 'completed')
"""

MERGED_DAILY_TABLE = f"""
SELECT day, status, message, response_status, {count("created_at < TIMESTAMP '2025-06-01'")} AS qty_before,
       count(*) AS qty,
       CASE WHEN qty_before = 0 THEN 'inserted' WHEN qty > qty_before THEN 'updated' ELSE 'unchanged' END AS change
FROM {REPORTED_ATTEMPTS} GROUP BY 1, 2, 3, 4
"""

FILE_COUNTS = f"""
SELECT i.id AS import_id, count(s.id) AS staged, {count("verdict = 'valid'")} AS valid,
       {count("verdict = 'invalid'")} AS invalid, {_DISTINCT_TAX_ID_COUNT} AS tax_ids, {_DISTINCT_PAIR_COUNT} AS pairs,
       coalesce(total_rows, 0) = staged AND coalesce(rows_failed, 0) = invalid AS ledger_agrees
FROM imports i LEFT JOIN staged_rows s ON s.import_id = i.id GROUP BY i.id, total_rows, rows_failed
"""

FILE_TABLE = f"""
SELECT import_id, filename, loaded_on, rows_ok, tax_ids AS customers_processed, 0::BIGINT AS customers_active,
       0::BIGINT AS customers_inactive, tax_ids AS customers_new, pairs, pairs_processed, pairs_active,
       pairs_inactive, 0::BIGINT AS new_processed, 0::BIGINT AS new_active, 0::BIGINT AS new_inactive
FROM {_file_allocation_sql()}
"""

_COVERAGE_BASIS_POINTS = divide_half_up(
    f"10000 * (SELECT count(*) FROM attempts WHERE {FINISHED})", "all_pairs"
)
COVERAGE_TABLE = f"""
SELECT import_id, filename, loaded_on, pairs, pairs_processed,
       (if(pairs = 0, 0, {_COVERAGE_BASIS_POINTS}) * 0.01)::DECIMAL(12, 2) AS pct_coverage
FROM {_file_allocation_sql()}
"""

FILE_REPORT = file_report_sql()

FIRST_SEEN = f"""
WITH pairs AS (
    SELECT tax_id, unit, min(import_id) AS import_id FROM staged_rows
    WHERE verdict = 'valid' AND tax_id IS NOT NULL AND unit IS NOT NULL
      AND import_id IN (SELECT id FROM imports WHERE status = 'completed')
    GROUP BY tax_id, unit),
verdicts AS (
    SELECT DISTINCT ON (c.tax_id, u.unit) c.tax_id, u.unit, a.status
    FROM attempts a JOIN customers c ON c.id = a.customer_id JOIN units u ON u.id = a.unit_id AND u.customer_id = c.id
    WHERE a.status IN ('active', 'inactive') ORDER BY a.updated_at DESC, a.id DESC)
SELECT import_id, filename, count(tax_id) AS new_pairs, {_ACTIVE} AS active, {_INACTIVE} AS inactive,
       new_pairs - active - inactive AS pending
FROM (SELECT id AS import_id, filename FROM imports WHERE status = 'completed')
LEFT JOIN pairs USING (import_id) LEFT JOIN verdicts USING (tax_id, unit)
GROUP BY import_id, filename
"""

REFRESHED_TABLES = f"""
SELECT 1 AS step, 'daily_agg' AS table_name, count(*) AS row_count, coalesce(sum(qty), 0)::BIGINT AS total, true AS ok
FROM ({DAILY_TABLE})
UNION ALL SELECT 2, 'coverage_agg', count(*), coalesce(sum(pairs_processed), 0)::BIGINT, true FROM ({COVERAGE_TABLE})
UNION ALL SELECT 3, 'file_agg', count(*), coalesce(sum(pairs_processed), 0)::BIGINT, true FROM ({FILE_TABLE})
"""

DASHBOARD = f"""
WITH selected AS (
    FROM {REPORTED_ATTEMPTS} WHERE strftime(day, '%Y-%m') = '2025-03' OR day IN ('2025-03-31', '2025-06-02', '2025-06-03'))
SELECT 'summary' AS section, day AS label, * EXCLUDE (day) FROM ({_daily_summary_sql("selected")})
UNION ALL SELECT 'messages', message, qty, NULL, NULL, NULL, NULL FROM ({_message_distribution_sql("selected")})
UNION ALL SELECT 'files', filename, pairs_processed, pairs_active, pct_active, pairs_inactive, pct_inactive
FROM ({FILE_REPORT})
"""

LATEST_FILES = """
SELECT tax_id, import_id, row_idx, filename
FROM staged_rows s JOIN imports i ON i.id = import_id
WHERE verdict = 'valid' AND tax_id IS NOT NULL
QUALIFY s.id = max(s.id) OVER (PARTITION BY tax_id)
"""

ATTRIBUTED_ATTEMPTS = f"""
SELECT a.id, a.updated_at::DATE AS day, a.status, r.message, r.status AS response_status, u.company,
       coalesce(c.vendor, 'vendor2') AS vendor,
       if(a.extracted_at IS NULL, 'historical', coalesce(f.filename, 'operational')) AS origin
FROM attempts a
LEFT JOIN responses r ON r.id = a.response_id
LEFT JOIN customers c ON c.id = a.customer_id
LEFT JOIN units u ON u.id = a.unit_id
LEFT JOIN ({LATEST_FILES}) f ON f.tax_id = c.tax_id
WHERE a.status <> 'pending' AND a.response_id IS NOT NULL
"""

ATTRIBUTED_DAILY_TABLE = f"""
SELECT * EXCLUDE (id), count(*) AS qty
FROM ({ATTRIBUTED_ATTEMPTS}) WHERE {FINISHED} AND response_status IS NOT NULL GROUP BY ALL
"""

TOP_ORIGINS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, origin) AS place, origin, count(*) AS qty
FROM ({ATTRIBUTED_ATTEMPTS}) GROUP BY origin QUALIFY place <= 10
"""

SELECTION_SUMMARIES = f"""
WITH answered AS MATERIALIZED ({ATTRIBUTED_ATTEMPTS})
SELECT selection, day, count(*) AS total, {_ACTIVE} AS active, {_INACTIVE} AS inactive
FROM (SELECT 'all' AS selection, * FROM answered
      UNION ALL SELECT 'vendor', * FROM answered WHERE vendor = 'vendor2'
      UNION ALL SELECT 'companies', * FROM answered WHERE company IN ('north', 'coast')
      UNION ALL SELECT 'combined', * FROM answered
                WHERE vendor = 'vendor2' AND company IN ('north', 'coast') AND origin = 'historical'
                  AND (strftime(day, '%Y-%m') = '2025-03' OR day IN ('2025-03-31', '2025-06-02'))
      UNION ALL SELECT 'december', * FROM answered WHERE strftime(day, '%Y-%m') = '2024-12')
GROUP BY selection, day
"""

VENDOR_OPTIONS = f"""
SELECT vendor, kind, value, if(kind = 'month', value[6:7] || '/' || value[1:4], value) AS label, count(*) AS agg_rows,
       sum(qty)::BIGINT AS qty, count(DISTINCT day) AS days, count(DISTINCT company) AS companies,
       count(DISTINCT origin) AS origins
FROM (SELECT *, unnest(['day', 'month', 'company', 'origin', 'all']) AS kind,
             unnest([day::VARCHAR, strftime(day, '%Y-%m'), company, origin, 'all']) AS value
      FROM ({ATTRIBUTED_DAILY_TABLE}))
WHERE value IS NOT NULL GROUP BY vendor, kind, value
"""
