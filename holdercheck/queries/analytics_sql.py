"""DuckDB reference SQL for ``queries.analytics``. Approximate queries are compared against exact values."""

from holdercheck.queries.common_sql import FINISHED, count

_CHECKS = (
    "(FROM attempts WHERE status IN ('active', 'inactive') AND unit_id IS NOT NULL)"
)
_PAIR_HISTORY_WINDOW = "(PARTITION BY customer_id, unit_id ORDER BY updated_at, id)"

VERIFIED_CONTACTS = f"""
SELECT k.customer_id, k.unit_id, c.tax_id, u.unit, c.name, k.partner_no, k.updated_at AS verified_at,
       (SELECT number FROM phones p WHERE p.customer_id = c.id AND number IS NOT NULL
        ORDER BY kind IS DISTINCT FROM 'mobile', p.id DESC LIMIT 1) AS phone,
       street, city, state, postal_code
FROM (SELECT DISTINCT ON (customer_id, unit_id) * FROM {_CHECKS} ORDER BY updated_at DESC, id DESC) k
JOIN customers c ON c.id = k.customer_id
JOIN units u ON u.id = k.unit_id
LEFT JOIN (SELECT DISTINCT ON (unit_id) * FROM addresses ORDER BY id DESC) a ON a.unit_id = k.unit_id
WHERE k.status = 'active'
"""

STATUS_PERIODS = f"""
WITH islands AS (
    SELECT *, row_number() OVER {_PAIR_HISTORY_WINDOW} AS n,
           row_number() OVER (PARTITION BY customer_id, unit_id, status ORDER BY updated_at, id) AS of_status
    FROM {_CHECKS})
SELECT customer_id, unit_id, row_number() OVER runs AS period_no, status, min(updated_at) AS valid_from,
       max(updated_at) AS last_checked, lead(min(updated_at)) OVER runs AS valid_to, count(*) AS checks
FROM islands GROUP BY customer_id, unit_id, status, n - of_status
WINDOW runs AS (PARTITION BY customer_id, unit_id ORDER BY min(n))
"""

HOLDER_CONFLICTS = f"""
SELECT unit, count(*) AS claimants, {count("status = 'active'")} AS confirmed, {count("status IS NULL")} AS unchecked,
       last(u.customer_id ORDER BY v.updated_at, v.id) FILTER (WHERE status = 'active') AS holder_id,
       max(v.updated_at) FILTER (WHERE status = 'active') AS confirmed_at
FROM units u
LEFT JOIN (SELECT DISTINCT ON (unit_id) * FROM {_CHECKS} ORDER BY updated_at DESC, id DESC) v ON v.unit_id = u.id
GROUP BY unit HAVING count(*) > 1
"""

CUSTOMER_GROUPS = """
WITH RECURSIVE
people AS (SELECT id FROM customers WHERE tax_id <> '00000000000'),
listed AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY value) AS hub
    FROM (SELECT customer_id, 'unit ' || unit AS value FROM units
          UNION SELECT customer_id, 'phone ' || number FROM phones WHERE number IS NOT NULL)
    WHERE customer_id IN (FROM people)),
links AS MATERIALIZED (SELECT customer_id AS a, hub AS b FROM listed UNION SELECT hub, customer_id FROM listed),
reached(id, start) AS (
    SELECT id, id FROM people WHERE id NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT b, start FROM reached JOIN links ON a = id WHERE b > start)
SELECT id AS customer_id, min(start) AS group_id, count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached GROUP BY id
"""

EXACT_CHECKED_PAIRS = f"""
SELECT period, count(*) AS checks, count(DISTINCT customer_id) AS customers,
       count(DISTINCT (customer_id, unit_id)) FILTER (WHERE unit_id IS NOT NULL) AS pairs
FROM (SELECT *, unnest([strftime(updated_at, '%Y-%m-%d'), strftime(updated_at, '%Y-%m'), 'all']) AS period
      FROM attempts WHERE {FINISHED})
GROUP BY period
"""

EXACT_INTAKE_REACH = """
WITH delivered AS (
    SELECT created_at::DATE AS loaded_on, (tax_id, unit) AS pair,
           row_number() OVER (PARTITION BY tax_id, unit ORDER BY created_at) = 1 AS is_new
    FROM staged_rows JOIN imports i ON i.id = import_id
    WHERE status = 'completed' AND verdict = 'valid' AND tax_id IS NOT NULL AND unit IS NOT NULL)
SELECT loaded_on, count(*) AS valid_rows, count(DISTINCT pair) AS pairs,
       (sum(count(*) FILTER (WHERE is_new)) OVER (ORDER BY loaded_on))::BIGINT AS pairs_to_date
FROM delivered GROUP BY loaded_on
"""

SORTED_RECHECK_GAPS = f"""
SELECT strftime(updated_at, '%Y-%m') AS month, list(gap ORDER BY gap) AS gaps
FROM (SELECT updated_at, date_sub('second', lag(updated_at) OVER {_PAIR_HISTORY_WINDOW}, updated_at) AS gap FROM {_CHECKS})
WHERE gap IS NOT NULL GROUP BY month
"""

EXACT_IDENTIFIER_COUNTS = """
SELECT kind, value, count(*) AS occurrences, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total
FROM (SELECT 'tax_id' AS kind, tax_id AS value FROM staged_rows WHERE verdict = 'valid'
      UNION ALL SELECT 'phone', number::VARCHAR FROM phones)
WHERE value IS NOT NULL GROUP BY kind, value
"""

# Each unit's first verdict and cohort, plus the vendor used by a simple baseline model.
FIRST_VERDICTS = f"""
SELECT u.id AS unit_id, c.vendor, v.status = 'active' AS label,
       CASE WHEN v.updated_at < TIMESTAMP '2025-05-01' THEN 'training' WHEN v.id IS NULL THEN 'unchecked'
            ELSE 'holdout' END AS cohort
FROM units u
LEFT JOIN customers c ON c.id = u.customer_id
LEFT JOIN (SELECT DISTINCT ON (unit_id) * FROM {_CHECKS} ORDER BY updated_at, id) v ON v.unit_id = u.id
"""

ANNOTATED_LISTS = """
WITH delivered AS (
    SELECT s.id AS staged_id, import_id, row_idx, tax_id, unit, i.created_at AS loaded_at,
           verdict = 'valid' AND tax_id IS NOT NULL AND unit IS NOT NULL AS usable
    FROM staged_rows s JOIN imports i ON i.id = import_id AND i.status = 'completed'),
pair_checks AS (
    SELECT tax_id, unit, true AS usable, a.updated_at,
           {'at': a.updated_at, 'id': a.id, 'status': status, 'partner_no': partner_no} AS made
    FROM attempts a JOIN customers c ON c.id = a.customer_id JOIN units u ON u.id = unit_id AND u.customer_id = c.id
    WHERE status IN ('active', 'inactive'))
SELECT staged_id, import_id, row_idx, tax_id, unit,
       if(usable, coalesce(max(made).status, 'unchecked'), 'unusable') AS outcome, max(made).partner_no AS partner_no,
       max(updated_at) AS checked_at, (max(made) FILTER (updated_at <= loaded_at)).status AS status_at_load,
       min(updated_at) FILTER (updated_at > loaded_at) AS next_checked_at
FROM delivered LEFT JOIN pair_checks USING (tax_id, unit, usable)
GROUP BY staged_id, import_id, row_idx, tax_id, unit, usable
"""
