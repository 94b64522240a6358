"""DuckDB SQL equivalents of the queries in ``queries.transfers``."""

from holdercheck.queries.common_sql import zero_pad

MANIFESTS = """
SELECT batch_id, min(claimed_at) AS claimed_at, count(*) AS total, false AS dry_run,
       list(struct_pack(attempt_id, tax_id, unit, status) ORDER BY pos) AS records
FROM manifest_records GROUP BY batch_id
"""

RESULT_ROWS = """
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY line_no) - 1 AS row_idx,
       coalesce(tax_id, '') AS tax_id, coalesce(unit, '') AS unit, coalesce(partner_no, '') AS partner_no,
       coalesce(flag, '') AS flag, coalesce(error, '') AS error
FROM (SELECT DISTINCT * FROM lookup_results)
"""

ARCHIVED_BATCHES = """
SELECT batch_id, batch_ts, manifest_rows, result_rows
FROM (SELECT batch_id, count(*) AS manifest_rows FROM manifest_records GROUP BY batch_id)
JOIN (SELECT batch_id, strftime(max(received_at), '%Y%m%d_%H%M%S') AS batch_ts, count(DISTINCT line_no) AS result_rows
      FROM lookup_results GROUP BY batch_id) USING (batch_id)
"""

LOADED_CUSTOMERS = f"SELECT id, {zero_pad('tax_id', 11)} AS tax_id, name, birth_date, created_at FROM customers"
