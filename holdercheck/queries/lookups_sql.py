"""DuckDB SQL equivalents of the queries in ``queries.lookups``.

The HTML regexes here assume that every tag is closed. The tests cover malformed HTML with separate pages.
"""

from html.entities import name2codepoint

from holdercheck.queries.common_sql import (
    NOW,
    WHITESPACE_PATTERN,
    count,
    digits_only,
    divide_half_up,
    zero_pad,
    trim,
)
from holdercheck.queries.promotion_sql import INGESTION_CTES
from holdercheck.queries.queue_sql import WAITING_PAIRS
from holdercheck.queries.reports_sql import file_report_sql

_JOIN_KEYS = f"""{zero_pad(digits_only("nullif(tax_id, '')"), 11)} AS tax_key, {zero_pad(digits_only("nullif(unit, '')"), 10)} AS unit_key"""

INTERPRETATION_COLUMNS = f"""
    CASE upper({trim("flag")}) WHEN 'S' THEN 1
         WHEN 'N' THEN if(regexp_matches(lower(error), 'n[aã]o pertencem ao atual titular'), 3, 2)
         ELSE 4 END::BIGINT AS response_id,
    CASE upper({trim("flag")}) WHEN 'S' THEN 'active' WHEN 'N' THEN 'inactive' ELSE 'pending' END AS status,
    nullif({trim("partner_no")}, '') AS partner_no"""

MATCHING_CTES = f"""
results AS (SELECT DISTINCT *, {_JOIN_KEYS} FROM lookup_results),
records AS (SELECT *, {_JOIN_KEYS} FROM manifest_records),
matched AS (
    FROM results
    LEFT JOIN (SELECT batch_id, tax_key, unit_key, arg_max(attempt_id, pos) AS attempt_id FROM records GROUP BY ALL)
    USING (batch_id, tax_key, unit_key)),
correlated AS (
    SELECT *, CASE WHEN attempt_id NOT IN (SELECT id FROM attempts WHERE status = 'processing') THEN 'not claimed'
                   WHEN row_number() OVER (PARTITION BY attempt_id ORDER BY batch_id, line_no) = 1 THEN 'applies'
                   ELSE 'repeat' END AS outcome
    FROM matched WHERE attempt_id IS NOT NULL)
"""

INTERPRETED_RESULTS = (
    f"SELECT DISTINCT batch_id, line_no, {INTERPRETATION_COLUMNS} FROM lookup_results"
)

CORRELATED_RESULTS = f"WITH {MATCHING_CTES} SELECT batch_id, line_no, attempt_id, tax_key, unit_key, outcome FROM correlated"

UNMATCHED_RESULTS = f"""
WITH {MATCHING_CTES}
SELECT batch_id, line_no, tax_id, unit,
       CASE WHEN batch_id NOT IN (SELECT batch_id FROM records) THEN 'no manifest'
            WHEN coalesce(tax_id, '') = '' OR coalesce(unit, '') = '' THEN 'missing id' ELSE 'unknown pair' END AS cause
FROM matched WHERE attempt_id IS NULL
"""

OUTCOME_COUNTS = f"""
SELECT batch_id, outcome, count(*) AS results FROM ({CORRELATED_RESULTS}) GROUP BY ALL
UNION ALL SELECT batch_id, cause, count(*) FROM ({UNMATCHED_RESULTS}) GROUP BY ALL
"""

KNOWN_ANSWERS = f"""
WITH {MATCHING_CTES}
SELECT m.batch_id, pos, m.tax_id, m.unit, partner_no, flag, error
FROM manifest_records m
LEFT JOIN (SELECT DISTINCT ON (tax_key, unit_key) * FROM results WHERE upper({trim("flag")}) IN ('S', 'N')
           ORDER BY received_at DESC, batch_id DESC, line_no DESC) ON tax_key = m.tax_id AND unit_key = m.unit
"""

BATCH_PROGRESS = f"""
WITH {MATCHING_CTES},
counted AS (
    SELECT batch_id, count(pos) AS total, count(line_no) AS done, count(attempt_id) AS matched
    FROM (SELECT batch_id, pos FROM records UNION ALL BY NAME SELECT batch_id, line_no, attempt_id FROM matched)
    GROUP BY batch_id)
SELECT batch_id, total, done, ({divide_half_up("10000 * done", "total")} * 0.01)::DECIMAL(12, 2) AS "percent", matched,
       done - matched AS unmatched
FROM counted
"""

_NAMED_ENTITIES = (
    "MAP {"
    + ", ".join(f"'&{name};': {code}" for name, code in name2codepoint.items())
    + "}"
)
_CELL_TEXT = f"""trim(regexp_replace(coalesce(array_to_string(list_transform(
    regexp_extract_all(regexp_replace(cell, '<[^>]*>', '', 'g'), '&#?[0-9A-Za-z]+;|[^&]+|&'),
    lambda p: coalesce(chr(CASE WHEN p LIKE '&#x%' THEN ('0' || p[3:-2])::INT WHEN p LIKE '&#%' THEN p[3:-2]::INT
                                ELSE {_NAMED_ENTITIES}[p] END), p)), ''), ''), '{WHITESPACE_PATTERN}+', ' ', 'g'))"""

PAGE_ANSWERS = rf"""
WITH found AS (
    SELECT DISTINCT page_id, regexp_extract(html, '(?s)<table[^>]*\sid=["'']resultadoTable["''](.*?)</table>', 1) AS t
    FROM lookup_pages),
first_rows AS (SELECT page_id, regexp_extract(t, '(?s)<tbody.*?<tr(.*?)</tr>', 1) AS r FROM found),
cells AS MATERIALIZED (
    SELECT page_id, list_transform(regexp_extract_all(r, '(?s)<td[^>]*>(.*?)</td>', 1), lambda cell: {_CELL_TEXT}) AS c
    FROM first_rows)
SELECT page_id, c[3] AS partner_cell, c[4] AS state_cell, c[3] IS NOT NULL AS answered,
       regexp_extract(c[3], '^[0-9]+$') AS partner_no,
       CASE WHEN partner_no <> '' THEN 'S' WHEN answered THEN 'N' END AS flag,
       CASE WHEN flag = 'S' THEN '' WHEN c[3] = '' AND c[4] ILIKE '%inativo%' THEN 'Instalação inativa'
            ELSE c[3] END AS error
FROM cells
"""

PAGE_STATES = r"""
SELECT DISTINCT page_id,
    CASE WHEN html IS NULL THEN 'missing'
         WHEN regexp_matches(html, '<[^>]*\sid=["'']txtLoginUser["'']') THEN 'logged out'
         WHEN html ILIKE '%custom error module%' THEN 'server error'
         WHEN regexp_extract(html, '(?s)\sclass=["'']([^"'']* )?modal-title[ "''][^>]*>(.*?)</(h[1-6]|div)>', 2)
              ILIKE '%acesso negado%' THEN 'access denied'
         ELSE 'fine' END AS page_state
FROM lookup_pages
"""

_PAIR_ANSWERS_CTES = f"""
tried AS (
    SELECT *, row_number() OVER (PARTITION BY padded, unit ORDER BY fetched_at, page_id) AS turn
    FROM (SELECT DISTINCT page_id, {zero_pad("tax_id", 11)} AS padded, unit, fetched_at FROM lookup_pages)
    JOIN ({PAGE_ANSWERS}) USING (page_id) QUALIFY turn <= 3),
pair_answers AS MATERIALIZED (
    SELECT padded, unit, partner_no, flag, error, turn FROM tried WINDOW pair AS (PARTITION BY padded, unit)
    QUALIFY turn = coalesce(min(turn) FILTER (WHERE answered) OVER pair, max(turn) OVER pair))
"""

RESUMED_LOOKUPS = f"""
WITH {_PAIR_ANSWERS_CTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY pos) AS n FROM manifest_records)
SELECT batch_id, pos, tax_id, m.unit, partner_no, flag, error, coalesce(turn, 0)::INT AS tries
FROM ranked m LEFT JOIN pair_answers p ON p.padded = {zero_pad("m.tax_id", 11)} AND p.unit = m.unit
WHERE n > (SELECT count(DISTINCT line_no) FROM lookup_results r WHERE r.batch_id = m.batch_id)
"""


def _attempt_changes_sql(
    history_table: str,
    answers_table: str,
    order_by: str,
    now: str,
    release: str = "true",
) -> str:
    """Build SQL for the history rows inserted or updated by applying ``answers_table``, keyed by ``attempt_id``."""
    return f"""
    SELECT (SELECT max(id) FROM {history_table}) + row_number() OVER (ORDER BY {order_by}) AS id, 'result' AS change,
           a.customer_id, a.unit_id, r.response_id, r.partner_no, r.status, {now} AS updated_at
    FROM (SELECT attempt_id, {order_by}, {INTERPRETATION_COLUMNS} FROM {answers_table}) r JOIN {history_table} a ON a.id = r.attempt_id
    UNION ALL
    SELECT id, if(id IN (SELECT attempt_id FROM {answers_table}), 'requeued', 'released'), customer_id, unit_id,
           response_id, partner_no, 'pending', {now}
    FROM {history_table}
    WHERE id IN (SELECT attempt_id FROM {answers_table})
       OR {release} AND status = 'processing' AND updated_at < {now} - INTERVAL 2 HOUR"""


def _cycle_ctes(k: int, customers: str = "customers", units: str = "units") -> str:
    """Build the CTEs for cycle ``k``, which derive ``history_{k}`` from ``history_{k - 1}``."""
    previous_history = f"history_{k - 1}"
    now = f"({NOW} + INTERVAL {k - 1} MINUTE)"
    return f"""
claimed_{k} AS MATERIALIZED (
    SELECT a.*, c.tax_id, u.unit, row_number() OVER (ORDER BY a.updated_at, a.id) AS pos
    FROM {previous_history} a JOIN {customers} c ON c.id = a.customer_id JOIN {units} u ON u.id = a.unit_id
    WHERE a.status = 'pending' QUALIFY pos <= 500),
answers_{k} AS MATERIALIZED (
    SELECT c.id AS attempt_id, pos, p.partner_no, flag, error
    FROM claimed_{k} c LEFT JOIN pair_answers p ON p.padded = {zero_pad("c.tax_id", 11)} AND p.unit = c.unit
    QUALIFY pos = max(pos) OVER (PARTITION BY c.tax_id, c.unit)),
changes_{k} AS MATERIALIZED (
    {_attempt_changes_sql(previous_history, f"answers_{k}", "pos", now, release=f"EXISTS (FROM claimed_{k})")}
    UNION ALL
    SELECT id, 'claimed', customer_id, unit_id, response_id, partner_no, 'processing', {now}
    FROM claimed_{k} WHERE id NOT IN (SELECT attempt_id FROM answers_{k})),
history_{k} AS MATERIALIZED (
    SELECT * FROM {previous_history} WHERE id NOT IN (SELECT id FROM changes_{k})
    UNION ALL BY NAME SELECT * EXCLUDE (change) FROM changes_{k})
"""


def _cycle_report_sql(k: int) -> str:
    status_by_alias = {
        "active": "active",
        "inactive": "inactive",
        "unresolved": "pending",
    }
    count_columns = ", ".join(
        f"""{count(f"change = 'result' AND status = '{status}'")} AS {alias}"""
        for alias, status in status_by_alias.items()
    )
    return f"""
    SELECT {k} AS cycle, (SELECT count(*) FROM claimed_{k}) AS claimed, {count_columns},
           {count("change = 'released'")} AS released,
           (SELECT count(*) FROM history_{k} WHERE status = 'pending') AS pending_after,
           (SELECT count(*) FROM history_{k} WHERE status = 'processing') AS processing_after
    FROM changes_{k}"""


APPLIED_RESULTS = f"""
WITH {MATCHING_CTES}, applying AS MATERIALIZED (FROM correlated WHERE outcome = 'applies')
{_attempt_changes_sql("attempts", "applying", "batch_id, line_no", NOW)}
"""

CYCLE_CHANGES = f"WITH {_PAIR_ANSWERS_CTES}, history_0 AS (FROM attempts), {_cycle_ctes(1)} SELECT * FROM changes_1"

CYCLE_REPORTS = f"""
WITH {_PAIR_ANSWERS_CTES}, history_0 AS (FROM attempts), {", ".join(map(_cycle_ctes, range(1, 6)))}
{" UNION ALL ".join(map(_cycle_report_sql, range(1, 6)))}
"""

FILE_REPORT_AFTER_FULL_RUN = f"""
WITH {INGESTION_CTES}, {_PAIR_ANSWERS_CTES},
history_0 AS MATERIALIZED (
    FROM attempts
    UNION ALL BY NAME SELECT id, customer_id, unit_id, 'pending' AS status, {NOW} AS updated_at FROM queued),
{_cycle_ctes(1, "all_customers", "all_units")}
{file_report_sql("promoted_ledger", "staged", "history_1")}
"""

_SERVICE_ANSWERS = f"""(
    SELECT DISTINCT ON (padded, unit) padded, unit, try_no, partner_no, flag, error
    FROM (SELECT DISTINCT ON (padded, unit, try_no) *, {zero_pad("tax_id", 11)} AS padded FROM service_replies ORDER BY id)
    WHERE try_no BETWEEN 1 AND 3 AND outcome = 'ok' ORDER BY try_no)"""

SERVICE_LOOKUPS = f"""
SELECT batch_id, pos, tax_id, m.unit, partner_no, flag, error, coalesce(try_no, 3)::INT AS tries
FROM manifest_records m LEFT JOIN {_SERVICE_ANSWERS} s ON padded = {zero_pad("tax_id", 11)} AND s.unit = m.unit
"""

WHOLE_QUEUE_CHANGES = f"""
WITH answers AS MATERIALIZED (
    SELECT id AS attempt_id, pos, s.partner_no, flag, error
    FROM ({WAITING_PAIRS}) w LEFT JOIN {_SERVICE_ANSWERS} s ON padded = {zero_pad("tax_id", 11)} AND s.unit = w.unit),
batches AS (
    SELECT unnest([attempt_id, (SELECT max(id) FROM attempts) + pos + 1]) AS id, pos // 2000 + 1 AS batch_no
    FROM answers)
SELECT id, change, batch_no, * EXCLUDE (id, change, batch_no)
FROM ({_attempt_changes_sql("attempts", "answers", "pos", NOW)}) LEFT JOIN batches USING (id)
"""
