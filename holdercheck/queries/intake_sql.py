"""DuckDB SQL equivalents of the queries in ``queries.intake``."""

from holdercheck.queries.common_sql import NOW, count, digits_only, zero_pad, trim


def _fields(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all(';' || {line_expr}, ';("(?:[^"]|"")*"|[^;]*)', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def _cell_value(header: str) -> str:
    field = f"fields[list_position(names, '{header}')]"
    return f"if({field} IN ('', 'NA', 'N/A', 'NULL'), NULL, {field})"


def _normalize_identifier(expr: str) -> str:
    return digits_only(f"split_part({expr}, '.', 1)")


_PHONE_CELLS = ", ".join(
    f"if(list_contains(names, 'Telefone {slot}'), {_cell_value(f'DDD{slot}')}, NULL) AS area_{slot}, "
    f"{_cell_value(f'Telefone {slot}')} AS phone_{slot}"
    for slot in range(1, 8)
)
SLOT_DIGITS = (
    "["
    + ", ".join(
        digits_only(f"concat(area_{slot}, phone_{slot})") for slot in range(1, 8)
    )
    + "]"
)

LANDED_FILES_CTES = f"""
headers AS MATERIALIZED (
    SELECT filename, count(*) AS lines, min(line_no) AS header_no,
           list_transform({_fields("regexp_replace(arg_min(line, line_no), '^' || chr(65279), '')")},
                          lambda h: {trim("h")}) AS names
    FROM contact_lines GROUP BY filename),
layouts AS (SELECT *, list_has_all(names, ['CPF/CNPJ', 'Unidade (consumidora)']) AS loadable FROM headers),
body AS MATERIALIZED (
    SELECT filename, line_no, line, names, loadable, {_fields("line")} AS fields,
           CASE WHEN {trim("line")} = '' THEN 'blank' WHEN len(fields) > len(names) THEN 'too many fields' END AS flaw
    FROM contact_lines JOIN layouts USING (filename) WHERE line_no > header_no),
cells AS MATERIALIZED (
    SELECT filename, line_no, loadable, row_number() OVER (PARTITION BY filename ORDER BY line_no) - 1 AS row_idx,
           {_cell_value("Nome")} AS raw_name, {_cell_value("CPF/CNPJ")} AS tax_cell, {_cell_value("Unidade (consumidora)")} AS unit_cell,
           {_cell_value("End Logradouro")} AS street, {_cell_value("Cidade")} AS city, {_cell_value("Estado")} AS state,
           {_cell_value("CEP")} AS postal_code, {_PHONE_CELLS}
    FROM body WHERE flaw IS NULL),
oldest_entries AS (SELECT * FROM imports QUALIFY id = min(id) OVER (PARTITION BY filename)),
intake_plan AS (
    SELECT filename, lines, id AS import_id, status AS import_status,
           CASE WHEN NOT ends_with(filename, '.csv') THEN 'ignore' WHEN NOT loadable THEN 'reject'
                WHEN id IS NULL THEN 'load' WHEN status = 'processing' THEN 'reload' ELSE 'skip' END AS action
    FROM layouts LEFT JOIN oldest_entries USING (filename)),
new_imports AS (
    SELECT filename, (SELECT coalesce(max(id), 0) FROM imports) + row_number() OVER (ORDER BY filename) AS import_id
    FROM intake_plan WHERE action IN ('load', 'reload')),
new_rows AS MATERIALIZED (
    SELECT *, left(tax_cell, 50) AS raw_tax_id,
           if(tax_cell IS NOT NULL AND length({_normalize_identifier("tax_cell")}) <= 11,
              {zero_pad(_normalize_identifier("tax_cell"), 11)}, NULL) AS tax_id,
           if({_normalize_identifier("unit_cell")} <> '', {zero_pad(_normalize_identifier("unit_cell"), 10)}, NULL) AS unit,
           if(tax_id IS NULL OR unit IS NULL, 'invalid', 'valid') AS verdict,
           CASE WHEN tax_id IS NULL THEN 'invalid tax id' WHEN unit IS NULL THEN 'invalid unit' END AS reason
    FROM cells JOIN new_imports USING (filename))
"""

SCANNED_CONTACTS = f"""
WITH {LANDED_FILES_CTES}
SELECT filename, row_idx, raw_name AS name, tax_cell AS tax_id, unit_cell AS unit, street, city, state, postal_code,
       list_filter({SLOT_DIGITS}, lambda d: length(d) >= 8) AS phones
FROM cells WHERE loadable AND ends_with(filename, '.csv')
"""

QUARANTINED_LINES = f"""
WITH {LANDED_FILES_CTES}
SELECT filename, line_no, if(loadable, flaw, 'missing column') AS reason, line
FROM body WHERE ends_with(filename, '.csv') AND (flaw IS NOT NULL OR NOT loadable)
"""

INTAKE_PLAN = f"WITH {LANDED_FILES_CTES} SELECT * FROM intake_plan"

STAGING_COUNTS = f"""
WITH {LANDED_FILES_CTES}
SELECT filename, count(*) AS total_rows, {count("verdict = 'valid'")} AS valid,
       {count("tax_id IS NULL")} AS invalid_tax_id, {count("tax_id IS NOT NULL AND unit IS NULL")} AS invalid_unit
FROM new_rows GROUP BY ROLLUP (filename) HAVING count(*) > 0
"""

# Omits the fingerprint column, whose format is implementation-defined, and compares full file contents instead.
DUPLICATE_FILES = """
WITH contents AS (
    SELECT filename, list(line ORDER BY line_no) AS content, filename IN (SELECT filename FROM imports) AS known
    FROM contact_lines GROUP BY filename)
SELECT filename, count(*) OVER (PARTITION BY content) AS copies,
       first_value(filename) OVER (PARTITION BY content ORDER BY known DESC, filename) AS original,
       original <> filename AS is_duplicate
FROM contents
"""

STAGED_CONTACTS = f"""
WITH {LANDED_FILES_CTES} SELECT filename, row_idx, raw_tax_id, tax_id, unit, verdict, reason FROM new_rows
"""

UNSEEN_CONTENT = f"""
WITH {LANDED_FILES_CTES},
files AS (
    SELECT filename, if(import_id IS NULL, 2, 1) AS run, action, content,
           action IN ('load', 'reload')
               OR action = 'skip' AND filename IN (SELECT filename FROM imports WHERE status = 'completed') AS kept
    FROM intake_plan
    JOIN (SELECT filename, list(line ORDER BY line_no) AS content FROM contact_lines GROUP BY ALL) USING (filename)),
judged AS (
    SELECT *, if(action = 'load', nullif(first_value(filename) OVER equals, filename), NULL) AS original
    FROM files WINDOW equals AS (PARTITION BY content, kept ORDER BY run, filename)),
loaded AS (
    SELECT filename, (SELECT coalesce(max(id), 0) FROM imports) + row_number() OVER (ORDER BY run, filename) AS id,
           {count("verdict = 'valid'")} AS rows_ok, {count("verdict = 'invalid'")} AS rows_failed
    FROM judged LEFT JOIN new_rows USING (filename)
    WHERE action IN ('load', 'reload') AND original IS NULL GROUP BY run, filename)
SELECT filename, run, if(original IS NULL, action, 'duplicate') AS action, original, id AS import_id, rows_ok,
       rows_failed
FROM judged LEFT JOIN loaded USING (filename)
"""

LEDGER_AFTER_STAGING = f"""
WITH {LANDED_FILES_CTES}
SELECT id, filename, status, total_rows, rows_ok, rows_failed, finished_at, false AS is_new
FROM imports WHERE id NOT IN (SELECT import_id FROM intake_plan WHERE action = 'reload')
UNION ALL
SELECT import_id, filename, 'completed', count(row_idx), {count("verdict = 'valid'")}, {count("verdict = 'invalid'")},
       {NOW}, true
FROM new_imports LEFT JOIN new_rows USING (import_id, filename) GROUP BY import_id, filename
"""

RECOVERED_IMPORTS = """
WITH stuck AS (
    SELECT id AS import_id, filename,
           id = (SELECT min(id) FROM imports o WHERE o.filename = i.filename)
               AND filename IN (SELECT filename FROM contact_lines) AS removed,
           (SELECT count(*) FROM staged_rows s WHERE s.import_id = i.id) AS staged
    FROM imports i WHERE status = 'processing')
SELECT import_id, filename, removed, if(removed, staged, 0) AS rows_deleted, if(removed, 0, staged) AS rows_left
FROM stuck
"""

PENDING_IMPORTS = f"""
SELECT import_id, filename, {count("processed_at IS NULL")} AS waiting_rows, count(processed_at) AS done_rows,
       min(row_idx) FILTER (WHERE processed_at IS NULL) AS resume_at, row_number() OVER (ORDER BY import_id) AS turn
FROM staged_rows JOIN imports i ON i.id = import_id
WHERE verdict = 'valid' AND status = 'completed'
GROUP BY import_id, filename HAVING waiting_rows > 0
"""

REATTACHED_ROWS = f"""
WITH {LANDED_FILES_CTES}
SELECT s.import_id, s.row_idx, c.line_no, c.raw_name AS source_name, c.tax_cell AS source_tax_id,
       CASE WHEN c.line_no IS NULL THEN 'missing'
            WHEN left(c.tax_cell, 50) IS NOT DISTINCT FROM s.raw_tax_id THEN 'same' ELSE 'changed' END AS outcome
FROM staged_rows s
JOIN imports i ON i.id = s.import_id
LEFT JOIN cells c ON c.filename = i.filename AND c.row_idx = s.row_idx
WHERE i.status = 'completed' AND i.filename IN (SELECT filename FROM contact_lines)
"""

RELATIVE_FILENAMES = r"""
SELECT *, count(*) OVER same AS entries, min(import_id) OVER same AS first_import_id
FROM (SELECT id AS import_id, filename,
             regexp_replace(replace(filename, '\', '/'), '^(D:/intake/|/srv/intake/)', '') AS relative_name
      FROM imports)
WINDOW same AS (PARTITION BY relative_name)
"""

MALFORMED_TAX_IDS = f"""
WITH found AS (SELECT *, {digits_only(f"regexp_replace({trim('raw_tax_id')}, '[.]0$', '')")} AS d FROM staged_rows)
SELECT import_id, row_idx, raw_tax_id, tax_id, if(length(d) BETWEEN 1 AND 11, lpad(d, 11, '0'), NULL) AS strict_tax_id,
       CASE WHEN strict_tax_id IS NULL THEN 'rejected' WHEN tax_id IS NULL THEN 'recovered'
            ELSE 'changed' END AS finding
FROM found WHERE strict_tax_id IS DISTINCT FROM tax_id
"""
