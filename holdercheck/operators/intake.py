"""Reconcile incoming files with the import ledger to plan loads, detect duplicates and track pending imports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.identifiers import normalize_tax_id
from holdercheck.functions.text import relative_filename
from holdercheck.operators import contacts
from holdercheck.operators.joins import add_membership_flag, join_summary, union_all
from holdercheck.operators.ordering import renumber_positions, add_row_numbers
from holdercheck.schemas import COMPLETED, VALID
from holdercheck.scratch import materialize


def get_ledger_state(imports: DataFrame) -> DataFrame:
    """Return the ``import_id``, ``import_status`` and ``interrupted`` flag of each filename's oldest ledger entry."""
    entries = imports.groupBy("filename").agg(
        F.expr("min(id) AS import_id"), F.expr("min_by(status, id) AS import_status")
    )
    return entries.withColumn("interrupted", F.col("import_status") == "processing")


def filter_unloaded_files(files: DataFrame, imports: DataFrame) -> DataFrame:
    """Keep the rows whose ``filename`` is not in the ledger or whose import was interrupted."""
    return join_summary(
        files,
        get_ledger_state(imports).filter("NOT interrupted"),
        ["filename"],
        "left_anti",
    )


def plan_intake(
    lines: DataFrame, imports: DataFrame, headers: Mapping[str, str] = contacts.HEADERS
) -> DataFrame:
    """Return each file's ``header`` and staging ``action``: load, reload, skip, reject or ignore."""
    files = (
        lines.groupBy("filename")
        .agg(F.expr("count(*) AS lines"), F.expr(f"{contacts.FIRST_LINE} AS header"))
        .withColumn(
            "loadable",
            contacts.has_identifiers(contacts.header_names("header.line"), headers),
        )
    )
    action = f"""CASE WHEN NOT {contacts.IS_CSV} THEN 'ignore'
                      WHEN NOT loadable THEN 'reject'
                      WHEN import_id IS NULL THEN 'load'
                      WHEN interrupted THEN 'reload'
                      ELSE 'skip' END"""
    joined = files.join(get_ledger_state(imports), "filename", "left")
    return joined.selectExpr(
        "filename",
        "lines",
        "import_id",
        "import_status",
        f"{action} AS action",
        "header",
    )


def find_recoverable_imports(imports: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``import_id`` of interrupted imports whose file is still in ``files`` and can be reloaded."""
    interrupted = get_ledger_state(imports).filter("interrupted")
    return interrupted.join(
        files.select("filename").distinct(), "filename", "left_semi"
    ).select("import_id")


def compute_content_hashes(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive hash of each file's lines.

    Each line is hashed with its position, and the hashes are summed as four 60-bit words. The sums
    can be computed in any order, so a file of any size can be hashed in parallel.
    """
    numbered = renumber_positions(lines, "filename", "line_no", "place")
    hashed = numbered.selectExpr(
        "filename", "sha2(concat(string(place), ':', line), 256) AS digest"
    )
    sums = ", ".join(
        f"string(sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS decimal(28,0))))"
        for start in (1, 16, 31, 46)
    )
    return hashed.groupBy("filename").agg(
        F.expr(f"sha2(concat_ws(':', {sums}), 256) AS content_hash")
    )


def find_duplicate_files(lines: DataFrame, imports: DataFrame) -> DataFrame:
    """Return each file's number of identical ``copies`` and their ``original``, preferring a file in the ledger."""
    files = materialize(
        add_membership_flag(
            compute_content_hashes(lines),
            imports.select("filename").distinct(),
            "known",
        )
    )
    hash_groups = files.groupBy("content_hash").agg(
        F.expr("count(*) AS copies"),
        F.expr("min(struct(NOT known, filename)).filename AS original"),
    )
    return join_summary(files, hash_groups, ["content_hash"]).selectExpr(
        "filename",
        "content_hash",
        "copies",
        "original",
        "original <> filename AS is_duplicate",
    )


def mark_duplicate_files(
    plan: DataFrame, lines: DataFrame, imports: DataFrame, stored_hashes: DataFrame
) -> DataFrame:
    """Change the action from 'load' to 'duplicate' for files with already seen content, and set their ``original``.

    Originals in ``stored_hashes`` take precedence, ordered by ``version``, followed by this plan's files, ordered by
    name. A planned file only gets a ``content_hash`` if it is loaded, reloaded, or skipped as already completed.
    """
    completed = imports.filter(COMPLETED).select("filename").distinct()
    files = add_membership_flag(plan, completed, "completed").join(
        compute_content_hashes(lines), "filename"
    )
    is_eligible = "action IN ('load', 'reload') OR action = 'skip' AND completed"
    files = materialize(
        files.withColumn(
            "content_hash", F.expr(f"if({is_eligible}, content_hash, NULL)")
        )
    )
    candidates = union_all(
        [
            stored_hashes.filter("original IS NULL"),
            files.select("filename", "content_hash"),
        ]
    )
    first_filename = F.expr(
        "min(struct(isnull(version), version, filename)).filename AS first"
    )
    originals = candidates.groupBy("content_hash").agg(first_filename)
    is_duplicate = "action = 'load' AND first <> filename"
    return join_summary(files, originals, ["content_hash"]).withColumns(
        {
            "action": F.expr(f"if({is_duplicate}, 'duplicate', action)"),
            "original": F.expr(f"if({is_duplicate}, first, NULL)"),
        }
    )


def count_staged_rows(staged: DataFrame) -> DataFrame:
    """Compute the ledger's total, valid and failed row counts for each import from its staged rows."""
    return staged.groupBy("import_id").agg(
        F.expr("count(*) AS total_rows"),
        F.expr(f"count_if({VALID}) AS rows_ok"),
        F.expr("count_if(verdict = 'invalid') AS rows_failed"),
    )


def preview_staging(lines: DataFrame, imports: DataFrame) -> DataFrame:
    """Count the rows a staging run would load, by file and verdict. The grand total has a null ``filename``."""
    validated = contacts.validate(
        contacts.read_contacts(
            filter_unloaded_files(lines.filter(contacts.IS_CSV), imports)
        )
    )
    return validated.rollup("filename").agg(
        F.expr("count(*) AS total_rows"),
        F.expr(f"count_if({VALID}) AS valid"),
        F.expr("count_if(reason = 'invalid tax id') AS invalid_tax_id"),
        F.expr("count_if(reason = 'invalid unit') AS invalid_unit"),
    )


def get_completed_imports(imports: DataFrame, *columns: str) -> DataFrame:
    """Select the ``import_id`` of fully staged imports, plus the SQL expressions in ``columns``."""
    return imports.filter(COMPLETED).selectExpr("id AS import_id", *columns)


def get_pending_imports(imports: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the completed imports that still have rows to promote, with progress and queue position (``turn``)."""
    progress = (
        staged.filter(VALID)
        .groupBy("import_id")
        .agg(
            F.expr("count_if(processed_at IS NULL) AS waiting_rows"),
            F.expr("count(processed_at) AS done_rows"),
            F.expr("min(row_idx) FILTER (WHERE processed_at IS NULL) AS resume_at"),
        )
    )
    pending = get_completed_imports(imports, "filename").join(
        progress.filter("waiting_rows > 0"), "import_id"
    )
    return add_row_numbers(pending, ["import_id"], "turn")


def join_source_lines(
    staged: DataFrame, imports: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join staged rows to their source lines, for files that still exist, as 'same', 'changed' or 'missing'."""
    completed = get_completed_imports(imports, "filename")
    available_files = materialize(
        completed.join(lines.select("filename").distinct(), "filename", "left_semi")
    )
    source_lines = join_summary(
        lines, available_files.select("filename").distinct(), ["filename"], "left_semi"
    )
    source_rows = contacts.read_contacts(source_lines, any_header=True).selectExpr(
        "filename",
        "row_idx",
        "line_no",
        "name AS source_name",
        "tax_id AS source_tax_id",
    )
    outcome = f"""CASE WHEN line_no IS NULL THEN 'missing'
                       WHEN left(source_tax_id, {contacts.RAW_TAX_ID_LENGTH}) <=> raw_tax_id THEN 'same'
                       ELSE 'changed' END"""
    return (
        staged.join(available_files, "import_id")
        .join(source_rows, ["filename", "row_idx"], "left")
        .selectExpr(
            "import_id",
            "row_idx",
            "line_no",
            "source_name",
            "source_tax_id",
            f"{outcome} AS outcome",
        )
    )


def relativize_filenames(imports: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Make ledger filenames relative to ``roots`` and identify the entries that refer to the same file."""
    relativized = imports.select(
        F.expr("id AS import_id"),
        "filename",
        relative_filename("filename", roots).alias("relative_name"),
    )
    entries_per_file = relativized.groupBy("relative_name").agg(
        F.expr("count(*) AS entries"), F.expr("min(import_id) AS first_import_id")
    )
    return join_summary(relativized, entries_per_file, ["relative_name"])


def find_malformed_tax_ids(staged: DataFrame) -> DataFrame:
    """Find the staged rows whose tax id would be rejected, recovered or changed by strict normalization."""
    finding = """CASE WHEN strict_tax_id IS NULL THEN 'rejected'
                      WHEN tax_id IS NULL THEN 'recovered'
                      ELSE 'changed' END"""
    return (
        staged.withColumn("strict_tax_id", normalize_tax_id("raw_tax_id", strict=True))
        .filter("strict_tax_id IS DISTINCT FROM tax_id")
        .selectExpr(
            "import_id",
            "row_idx",
            "raw_tax_id",
            "tax_id",
            "strict_tax_id",
            f"{finding} AS finding",
        )
    )
