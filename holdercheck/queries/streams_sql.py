"""DuckDB SQL equivalents of the final results of ``queries.streams``, as batch queries over the full tables."""

from holdercheck.queries.common_sql import NOW, count
from holdercheck.queries.intake_sql import STAGED_CONTACTS
from holdercheck.queries.lookups_sql import INTERPRETATION_COLUMNS, MATCHING_CTES
from holdercheck.queries.promotion_sql import PROMOTION_CTES
from holdercheck.queries.reports_sql import DAILY_TABLE

STAGED_ROWS = (
    f"SELECT filename, row_idx, tax_id, unit, verdict, reason FROM ({STAGED_CONTACTS})"
)

QUEUED_PAIRS = f"""
WITH {PROMOTION_CTES}
SELECT tax_id, unit, import_id, row_idx, customer_id IS NULL AS new_customer, unit_id IS NULL AS new_unit
FROM new_attempts
"""

ANSWERED_CLAIMS = f"""
WITH {MATCHING_CTES} SELECT attempt_id, batch_id, line_no, {INTERPRETATION_COLUMNS} FROM correlated WHERE outcome = 'applies'
"""

TIMED_OUT_CLAIMS = f"""
WITH {MATCHING_CTES}
SELECT batch_id, pos, attempt_id, claimed_at + INTERVAL 2 HOUR AS deadline
FROM records m
WHERE claimed_at + INTERVAL 2 HOUR < {NOW}
  AND NOT EXISTS (FROM results r
                  WHERE r.batch_id = m.batch_id AND r.tax_key = m.tax_key AND r.unit_key = m.unit_key
                    AND received_at BETWEEN claimed_at AND claimed_at + INTERVAL 2 HOUR)
"""

CLAIM_OUTCOMES = f"""
WITH {MATCHING_CTES},
claims AS (SELECT *, min(claimed_at) OVER (PARTITION BY batch_id) AS written FROM records),
files AS (
    SELECT *, max(received_at) OVER (PARTITION BY batch_id, date_trunc('hour', received_at)) AS landed FROM results),
met AS (
    SELECT batch_id, pos, attempt_id, line_no, landed, greatest(landed, written) AS arrival, partner_no, flag, error,
           pos = max(pos) OVER (PARTITION BY batch_id, line_no) AS receives
    FROM claims JOIN files USING (batch_id, tax_key, unit_key)),
applied AS (
    SELECT batch_id, pos, {INTERPRETATION_COLUMNS} FROM met
    WHERE receives AND attempt_id IN (SELECT id FROM attempts WHERE attempts.status = 'processing')
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY arrival, batch_id, landed, line_no) = 1)
SELECT batch_id, pos, attempt_id, answered_at,
       written + INTERVAL 2 HOUR < least({NOW}, answered_at) AS timed_out, response_id, applied.status, partner_no
FROM claims LEFT JOIN (SELECT batch_id, pos, min(arrival) AS answered_at FROM met GROUP BY ALL) USING (batch_id, pos)
LEFT JOIN applied USING (batch_id, pos)
"""

DAILY_COUNTS = f"SELECT day, status, message, response_status, qty FROM ({DAILY_TABLE})"

PAIR_STATUS = f"""
SELECT customer_id, unit_id, id AS attempt_id, status, partner_no, updated_at AS checked_at,
       count(*) OVER pair AS checks, {count("status = 'active'")} OVER pair AS active_checks
FROM attempts WHERE status IN ('active', 'inactive') AND unit_id IS NOT NULL
WINDOW pair AS (PARTITION BY customer_id, unit_id)
QUALIFY row_number() OVER (PARTITION BY customer_id, unit_id ORDER BY updated_at DESC, id DESC) = 1
"""
