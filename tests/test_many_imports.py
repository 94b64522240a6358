"""Check that jobs avoid the small files problem when there are many small imports. All test data is synthetic."""

from unittest import mock

import pytest
from holdercheck.operators import lookup
from holdercheck.plans import end_to_end, reporting
from holdercheck.streaming import intake
from tests.support import (
    CSV_HEADER,
    NOW,
    write_to_inbox,
    make_df,
    rows,
    tax_id,
    make_unit,
)


def make_import_records(ids, status="completed"):
    return [{"id": n, "filename": f"{n}.csv", "status": status} for n in ids]


def waiting(import_ids):
    """Return two valid, unprocessed staged rows for each import."""
    return [
        {
            "id": 2 * n + row_idx,
            "import_id": n,
            "row_idx": row_idx,
            "tax_id": tax_id(n),
            "unit": make_unit(row_idx),
            "verdict": "valid",
        }
        for n in import_ids
        for row_idx in (0, 1)
    ]


def test_streamed_small_imports_are_written_to_few_files(warehouse_of, tmp_path):
    import_ids = range(900, 1100)
    warehouse = warehouse_of(imports=make_import_records(import_ids))
    write_to_inbox(tmp_path / "inbox", "staged_rows", waiting(import_ids))
    intake.promote_arriving_rows(
        warehouse,
        str(tmp_path / "inbox"),
        str(tmp_path / "progress"),
        clock=lambda: NOW,
    ).awaitTermination()
    tables = warehouse.current()
    assert rows(tables["staged_rows"], "id", "processed_at") == [
        (row["id"], NOW) for row in waiting(import_ids)
    ]
    assert tables["attempts"].count() == 400
    assert len(tables["staged_rows"].inputFiles()) <= 10


def test_small_imports_are_exported_to_few_files_and_readable_by_import_id(
    spark, warehouse_of, tmp_path
):
    import_ids = range(900, 1100)
    export_dir = str(tmp_path / "export")
    exported_df = reporting.export_annotated_lists(
        warehouse_of(
            imports=make_import_records(import_ids), staged_rows=waiting(import_ids)
        ),
        export_dir,
    )
    assert rows(exported_df, "import_id", "row_idx", "outcome") == [
        (n, row_idx, "unchecked") for n in import_ids for row_idx in (0, 1)
    ]
    assert len(exported_df.inputFiles()) <= 10

    single_import_df = reporting.read_annotated_lists(spark, export_dir, import_id=1042)
    assert [(row.import_id, row.row_idx) for row in single_import_df.collect()] == [
        (1042, 0),
        (1042, 1),
    ]
    scan = single_import_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == sum(
        "/import_range=1/" in path for path in exported_df.inputFiles()
    )


@pytest.fixture
def landing(tmp_path):
    """Return a landing directory containing thirty single-row CSV files."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for n in range(1, 31):
        (landing_dir / f"new{n:02d}.csv").write_text(
            f"{CSV_HEADER}\nSomebody;{n};{n}\n"
        )
    return str(landing_dir)


def test_ingest_marks_small_imports_processed_without_shuffle_and_writes_few_files(
    warehouse_of, landing
):
    warehouse = warehouse_of()
    with mock.patch.object(warehouse, "commit", wraps=warehouse.commit) as commit_spy:
        end_to_end.ingest(warehouse, landing, NOW)
    staged_df = warehouse.current()["staged_rows"]
    assert rows(staged_df, "import_id", "tax_id", "processed_at") == [
        (n, tax_id(n), NOW) for n in range(1, 31)
    ]
    assert len(staged_df.inputFiles()) <= 10
    processed_df = commit_spy.call_args.args[1].append["staged_rows"]
    assert (
        "partitioning("
        not in processed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_pipeline_reports_all_small_imports_and_writes_few_files(
    spark, warehouse_of, landing
):
    import_ids = range(900, 1100)
    warehouse = warehouse_of(
        imports=make_import_records(import_ids), staged_rows=waiting(import_ids)
    )
    resolver = lookup.make_page_resolver(make_df(spark, "lookup_pages", []))
    report_df = end_to_end.run_pipeline(warehouse, landing, resolver, NOW).files
    expected = [(n, 2, 2) for n in import_ids] + [(n, 1, 1) for n in range(1100, 1130)]
    assert rows(report_df, "import_id", "rows_ok", "pairs") == expected
    assert len(warehouse.current()["staged_rows"].inputFiles()) <= 10
