"""DuckDB SQL equivalents of the queries in ``queries.promotion``."""

from holdercheck.queries.common_sql import NOW, clean_text, count
from holdercheck.queries.intake_sql import LANDED_FILES_CTES, SLOT_DIGITS

_STATE_LETTERS = "regexp_replace(state, '[^A-Za-z]', '', 'g')"
_CLEAN_FIELDS = f"""{clean_text("raw_name", 255)} AS name, {clean_text("street", 255)} AS street, {clean_text("city", 100)} AS city,
    if(length({_STATE_LETTERS}) >= 2, upper(left({_STATE_LETTERS}, 2)), NULL) AS state, {clean_text("postal_code", 20)} AS postal_code"""


def _phone_numbers_sql(source_table: str) -> str:
    return f"""
    SELECT * EXCLUDE (d), d::BIGINT AS number, if(d[-9] = '9', 'mobile', 'landline') AS kind
    FROM (SELECT import_id, row_idx, tax_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS slot, unnest(slots) AS d FROM {source_table})
    WHERE length(d) BETWEEN 8 AND 13 AND trim(d, '0') <> ''"""


def _next_id_sql(*id_columns: str, order: str = "import_id, row_idx") -> str:
    max_id_subqueries = ", ".join(
        "(SELECT max({1}) FROM {0})".format(*column.split(".")) for column in id_columns
    )
    return (
        f"greatest(0, {max_id_subqueries}) + row_number() OVER (ORDER BY {order}) AS id"
    )


def promotion_ctes(
    staged_table: str = "staged_rows",
    ledger_table: str = "imports",
    owned: tuple[str, ...] = ("units", "attempts", "phones", "addresses"),
) -> str:
    """Build the promotion CTEs, one ``new_*`` per entity. New ids exceed the foreign keys in the ``owned`` tables."""
    unit_id_columns = [
        f"{table}.unit_id" for table in ("attempts", "addresses") if table in owned
    ]
    return f"""
consumed AS (
    SELECT * FROM {staged_table}
    WHERE verdict = 'valid' AND processed_at IS NULL
      AND import_id IN (SELECT id FROM {ledger_table} WHERE status = 'completed')),
firsts AS (
    SELECT import_id, row_idx, tax_id, unit, {_CLEAN_FIELDS}, {SLOT_DIGITS} AS slots
    FROM consumed WHERE tax_id IS NOT NULL AND unit IS NOT NULL
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY import_id, tax_id, unit)),
kept AS MATERIALIZED (
    SELECT f.*, c.id AS customer_id, u.id AS unit_id
    FROM firsts f
    LEFT JOIN customers c ON c.tax_id = f.tax_id
    LEFT JOIN units u ON u.customer_id = c.id AND u.unit = f.unit),
arrived_pairs AS (SELECT DISTINCT ON (tax_id, unit) * FROM kept ORDER BY import_id, row_idx),
new_customers AS (
    SELECT {_next_id_sql("customers.id", *(f"{table}.customer_id" for table in owned))}, *
    FROM (SELECT DISTINCT ON (tax_id) * FROM kept WHERE customer_id IS NULL ORDER BY import_id, row_idx DESC)),
new_units AS (
    SELECT {_next_id_sql("units.id", *unit_id_columns)}, * FROM arrived_pairs WHERE unit_id IS NULL),
new_attempts AS (
    SELECT {_next_id_sql("attempts.id")}, * FROM arrived_pairs p
    WHERE NOT EXISTS (SELECT 1 FROM attempts a WHERE a.customer_id = p.customer_id AND a.unit_id = p.unit_id
                                                 AND a.status NOT IN ('active', 'inactive'))),
new_phones AS (
    SELECT {_next_id_sql("phones.id", order="import_id, row_idx, slot")}, *
    FROM (SELECT DISTINCT ON (tax_id, number) * FROM ({_phone_numbers_sql("kept")}) ORDER BY import_id, row_idx, slot) n
    WHERE NOT EXISTS (SELECT 1 FROM phones p JOIN customers c ON c.id = p.customer_id
                      WHERE c.tax_id = n.tax_id AND p.number = n.number)),
new_addresses AS (
    SELECT {_next_id_sql("addresses.id")}, *
    FROM (SELECT DISTINCT ON (tax_id, unit, postal_code) *, coalesce(postal_code, '') AS postal_key
          FROM kept WHERE street IS NOT NULL ORDER BY import_id, row_idx) n
    WHERE NOT EXISTS (SELECT 1 FROM addresses a
                      WHERE a.unit_id = n.unit_id AND coalesce({clean_text("a.postal_code", 20)}, '') = n.postal_key)),
promoted_ledger AS (
    SELECT * REPLACE (if(id IN (SELECT import_id FROM consumed),
                         (SELECT count(DISTINCT (tax_id, unit)) FROM {staged_table} s
                          WHERE s.import_id = i.id AND verdict = 'valid' AND tax_id IS NOT NULL AND unit IS NOT NULL),
                         rows_ok) AS rows_ok)
    FROM {ledger_table} i)
"""


PROMOTION_CTES = promotion_ctes()

INGESTION_CTES = f"""{LANDED_FILES_CTES},
reloaded AS (SELECT import_id FROM intake_plan WHERE action = 'reload'),
ledger AS MATERIALIZED (
    SELECT id, filename, status, rows_ok, created_at FROM imports WHERE id NOT IN (FROM reloaded)
    UNION ALL SELECT import_id, filename, 'completed', 0, {NOW} FROM new_imports),
staged AS MATERIALIZED (
    SELECT * FROM staged_rows WHERE import_id NOT IN (FROM reloaded) UNION ALL BY NAME SELECT * FROM new_rows),
{promotion_ctes("staged", "ledger")},
all_customers AS MATERIALIZED (
    SELECT id, tax_id, name FROM customers UNION ALL SELECT id, tax_id, name FROM new_customers),
all_units AS MATERIALIZED (
    SELECT id, customer_id, unit FROM units
    UNION ALL SELECT n.id, c.id, unit FROM new_units n JOIN all_customers c USING (tax_id)),
queued AS MATERIALIZED (
    SELECT n.id, c.id AS customer_id, u.id AS unit_id, n.tax_id, n.unit, n.import_id, n.row_idx, c.name
    FROM new_attempts n
    JOIN all_customers c ON c.tax_id = n.tax_id
    JOIN all_units u ON u.customer_id = c.id AND u.unit = n.unit)
"""

CLEAN_CONTACTS = f"SELECT import_id, row_idx, tax_id, unit, {_CLEAN_FIELDS} FROM staged_rows WHERE verdict = 'valid'"

CONTACT_PHONES = f"""
WITH valid AS (SELECT *, {SLOT_DIGITS} AS slots FROM staged_rows WHERE verdict = 'valid')
SELECT import_id, row_idx, slot, number, kind FROM ({_phone_numbers_sql("valid")})
"""

FIRST_ROWS = """
SELECT import_id, tax_id, unit, row_idx, raw_name, street, count(*) OVER pair AS copies
FROM staged_rows WHERE verdict = 'valid' AND tax_id IS NOT NULL AND unit IS NOT NULL
WINDOW pair AS (PARTITION BY import_id, tax_id, unit)
QUALIFY row_idx = min(row_idx) OVER pair
"""

RESOLVED_KEYS = """
SELECT import_id, row_idx, s.tax_id, s.unit, c.id AS customer_id, u.id AS unit_id,
       CASE WHEN c.id IS NULL THEN 'unknown customer' WHEN u.id IS NULL THEN 'unknown unit' ELSE 'known' END AS outcome
FROM staged_rows s
LEFT JOIN customers c ON c.tax_id = s.tax_id
LEFT JOIN units u ON u.customer_id = c.id AND u.unit = s.unit
WHERE verdict = 'valid' AND processed_at IS NULL
"""

NEW_CUSTOMERS = f"WITH {promotion_ctes(owned=())} SELECT id, tax_id, name, import_id, {NOW} AS created_at FROM new_customers"

NEW_UNITS = f"""
WITH {promotion_ctes(owned=("units",))}
SELECT id, tax_id, unit, customer_id AS stored_customer_id, import_id, true AS enabled, {NOW} AS created_at
FROM new_units
"""

NEW_ATTEMPTS = f"""
WITH {PROMOTION_CTES}
SELECT id, tax_id, unit, import_id, row_idx, 'pending' AS status, 4::BIGINT AS response_id, false AS extracted,
       {NOW} AS updated_at
FROM new_attempts
"""

NEW_PHONES = f"WITH {PROMOTION_CTES} SELECT id, tax_id, number, kind, import_id, row_idx, slot FROM new_phones"

NEW_ADDRESSES = f"""
WITH {PROMOTION_CTES} SELECT id, tax_id, unit, postal_key, street, city, state, postal_code FROM new_addresses
"""

PROCESSED_IMPORTS = f"""
WITH {PROMOTION_CTES},
counted AS (
    SELECT id, rows_ok, (SELECT count(*) FROM consumed WHERE import_id = i.id) AS stamped,
           (SELECT count(*) FROM staged_rows WHERE import_id = i.id AND processed_at IS NULL) AS waited
    FROM promoted_ledger i)
SELECT id AS import_id, stamped AS rows_stamped, waited - stamped AS rows_unstamped, rows_ok FROM counted
"""

_NEW_ROW_COUNTS = ", ".join(
    f"(SELECT count(*) FROM new_{table} n WHERE n.import_id = c.import_id) AS new_{table}"
    for table in ("customers", "units", "attempts", "phones", "addresses")
)
PROMOTION_COUNTS = f"""
WITH {PROMOTION_CTES}
SELECT import_id, (SELECT count(*) FROM kept k WHERE k.import_id = c.import_id) AS processed,
       {count("tax_id IS NULL OR unit IS NULL")} AS errors, {_NEW_ROW_COUNTS}
FROM consumed c GROUP BY import_id
"""

INGESTED_ATTEMPTS = f"""
WITH {INGESTION_CTES}
SELECT tax_id, unit, filename, row_idx, tax_id NOT IN (SELECT tax_id FROM customers) AS new_customer, name,
       (SELECT count(*) FROM phones p WHERE p.customer_id = q.customer_id)
           + (SELECT count(*) FROM new_phones p WHERE p.tax_id = q.tax_id) AS phone_rows,
       (SELECT count(*) FROM addresses a WHERE a.unit_id = q.unit_id)
           + (SELECT count(*) FROM new_addresses a WHERE a.tax_id = q.tax_id AND a.unit = q.unit) AS address_rows
FROM queued q JOIN ledger i ON i.id = q.import_id
"""
