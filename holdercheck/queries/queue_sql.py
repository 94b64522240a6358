"""DuckDB SQL equivalents of the queries in ``queries.queue``."""

from holdercheck.queries.common_sql import NOW, count

_STALE = f"status = 'processing' AND updated_at < {NOW} - INTERVAL 2 HOUR"
_RESOLVABLE = (
    "customer_id IN (SELECT id FROM customers) AND unit_id IN (SELECT id FROM units)"
)
_ATTEMPTS_WITH_PAIR = """(
    SELECT a.*, c.tax_id, u.unit
    FROM attempts a JOIN customers c ON c.id = a.customer_id LEFT JOIN units u ON u.id = a.unit_id)"""

LATEST_PENDING = f"""
SELECT id AS attempt_id, tax_id, unit, response_id, created_at, updated_at
FROM {_ATTEMPTS_WITH_PAIR} WHERE status = 'pending'
QUALIFY row_number() OVER (PARTITION BY tax_id, coalesce(unit, '') ORDER BY updated_at DESC, id DESC) = 1
"""

DEDUPLICATED_BATCH = f"""
SELECT row_number() OVER (ORDER BY updated_at, attempt_id) - 1 AS pos, attempt_id, tax_id, unit, updated_at
FROM ({LATEST_PENDING}) QUALIFY pos < 2000
"""

BATCH_PLAN = f"""
SELECT id AS attempt_id, n // 2000 + 1 AS batch_no, n % 2000 AS pos, status, tax_id, unit
FROM (SELECT *, row_number() OVER (ORDER BY status = 'reprocess', updated_at, id) - 1 AS n
      FROM {_ATTEMPTS_WITH_PAIR} WHERE status IN ('pending', 'reprocess') AND unit IS NOT NULL)
"""

ACTIVE_HOLDERS = f"""
SELECT id, tax_id, unit, partner_no, status, created_at, updated_at, extracted_at
FROM {_ATTEMPTS_WITH_PAIR} WHERE status = 'active'
"""

STATUS_COUNTS = f"""
SELECT status, count(*) AS attempts, {count(_RESOLVABLE)} AS resolvable, min(updated_at) AS oldest
FROM attempts GROUP BY status
"""

CLAIMED_BATCH = f"""
SELECT row_number() OVER (ORDER BY a.updated_at, id) - 1 AS pos, id AS attempt_id, tax_id, unit,
       a.updated_at AS queued_at, 'processing' AS status, {NOW} AS updated_at
FROM {_ATTEMPTS_WITH_PAIR} a WHERE a.status = 'pending' AND unit IS NOT NULL QUALIFY pos < 2000
"""

WAITING_PAIRS = f"""
SELECT *, row_number() OVER (ORDER BY status = 'reprocess', updated_at, id) - 1 AS pos
FROM (SELECT DISTINCT ON (tax_id, unit) * FROM {_ATTEMPTS_WITH_PAIR}
      WHERE status IN ('pending', 'reprocess') AND unit IS NOT NULL
      ORDER BY status = 'reprocess', updated_at DESC, id DESC)
"""

CLAIMED_PAIRS = f"""
SELECT pos, id AS attempt_id, tax_id, unit, w.status AS queued_status, w.updated_at AS queued_at,
       'processing' AS status, {NOW} AS updated_at
FROM ({WAITING_PAIRS}) w WHERE pos < 2000
"""

RELEASED_CLAIMS = f"""
SELECT id, updated_at AS claimed_at, stale AS released, if(stale, 'pending', status) AS status,
       if(stale, {NOW}, updated_at) AS updated_at
FROM (SELECT *, {_STALE} AS stale FROM attempts WHERE status = 'processing')
"""

PREVIEWED_CHANGES = f"""
WITH released AS (
    SELECT id, customer_id, unit_id, status AS old_status, updated_at AS old_time,
           if({_STALE}, 'pending', status) AS mid_status, if({_STALE}, {NOW}, updated_at) AS mid_time
    FROM attempts),
claimed AS (SELECT id FROM released WHERE mid_status = 'pending' AND {_RESOLVABLE} ORDER BY mid_time, id LIMIT 2000),
changed AS (
    SELECT *, if(id IN (FROM claimed), 'processing', mid_status) AS new_status,
           if(id IN (FROM claimed), {NOW}, mid_time) AS new_time
    FROM released)
SELECT id AS attempt_id, 'status' AS column_name, old_status AS old_value, new_status AS new_value
FROM changed WHERE old_status <> new_status
UNION ALL
SELECT id, 'updated_at', strftime(old_time, '%Y-%m-%d %H:%M:%S'), strftime(new_time, '%Y-%m-%d %H:%M:%S')
FROM changed WHERE old_time <> new_time
"""
