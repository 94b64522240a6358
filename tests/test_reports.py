from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from holdercheck import session
from holdercheck.operators import file_reports, quality, reports
from holdercheck.operators.reports import ReportFilter
from holdercheck.plans import maintenance, reporting
from holdercheck.sources.warehouse import ChangeSet
from tests.support import NOW, collect_tables, make_df, rows

MARCH = datetime(2025, 3, 31, 23, 59, 59)
APRIL = datetime(2025, 4, 1)

TABLES = {
    "responses": [
        {"id": 1, "message": "Confirmed", "status": "active"},
        {"id": 2, "message": "Closed", "status": "exclude"},
    ],
    "attempts": [
        {
            "id": 1,
            "customer_id": 1,
            "unit_id": 1,
            "response_id": 1,
            "status": "active",
            "updated_at": MARCH,
            "extracted_at": NOW,
        },
        {
            "id": 2,
            "customer_id": 2,
            "unit_id": 1,
            "response_id": 2,
            "status": "exclude",
            "updated_at": APRIL,
        },
        {
            "id": 3,
            "customer_id": 2,
            "response_id": 2,
            "status": "inactive",
            "updated_at": APRIL,
        },
    ],
    "customers": [{"id": 1, "tax_id": "1", "vendor": "vendor1"}],
    "units": [{"id": 1, "customer_id": 1, "unit": "1", "company": "north"}],
    "imports": [
        {"id": id_, "filename": f"{id_}.csv", "status": "completed"}
        for id_ in (1, 2, 3)
    ],
    "staged_rows": [
        {"id": id_, "import_id": id_, "tax_id": "1", "unit": "1", "verdict": "valid"}
        for id_ in (1, 2)
    ],
}


@pytest.fixture
def daily(spark):
    return reports.compute_daily_counts(
        make_df(spark, "attempts", TABLES["attempts"]),
        make_df(spark, "responses", TABLES["responses"]),
    )


def test_status_sets_are_configurable(daily):
    summary_df = reports.build_daily_summary(daily, inactive=("inactive", "exclude"))
    assert rows(summary_df.filter("day = 'Total'")) == [
        ("Total", 3, 1, "33.3%", 2, "66.7%")
    ]


def test_filters_apply_to_daily_summary_but_not_file_report(warehouse_of):
    warehouse = warehouse_of(**TABLES)
    assert reporting.refresh_reports(warehouse, attributed=True) == {}
    cases = [
        (ReportFilter(months="2025-03"), ["2025-03-31"]),
        (
            ReportFilter(months=["2025-03"], days="2025-04-01"),
            ["2025-03-31", "2025-04-01", "Total"],
        ),
        (ReportFilter(vendor="vendor2", companies="north"), ["2025-04-01"]),
        (ReportFilter(origins=["2.csv", "other.csv"], vendor=""), ["2025-03-31"]),
        (ReportFilter(months="2024-12"), []),
    ]
    for report_filter, expected_days in cases:
        dashboard = reporting.dashboard(warehouse, report_filter)
        assert [day for (day,) in rows(dashboard.summary, "day")] == expected_days
    assert (dashboard.messages.count(), dashboard.files.count()) == (0, 3)
    assert rows(
        warehouse.current()["coverage_agg"],
        "import_id",
        "pairs_processed",
        "pct_coverage",
    ) == [
        (1, 2, Decimal("150.00")),
        (2, 2, Decimal("150.00")),
        (3, 0, Decimal("0.00")),
    ]


def test_failed_table_refresh_keeps_existing_rows_and_does_not_block_other_tables(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of(**TABLES)
    warehouse.commit(
        warehouse.current(),
        ChangeSet(append={"coverage_agg": spark.sql("SELECT 99 AS pairs_processed")}),
    )
    monkeypatch.setattr(
        file_reports,
        "coverage",
        lambda files_df: files_df.selectExpr("raise_error('broken') AS pairs"),
    )
    failures = reporting.refresh_reports(warehouse)
    assert rows(reporting.describe_reports(warehouse.current(), list(failures))) == [
        (1, "daily_agg", 3, 3, True),
        (2, "coverage_agg", 1, 99, False),
        (3, "file_agg", 3, 4, True),
    ]


def test_merged_daily_counts_match_full_recompute(spark, warehouse_of):
    warehouse = warehouse_of(**TABLES)
    late_arriving_df = make_df(spark, "attempts", [TABLES["attempts"][0] | {"id": 4}])

    def assert_merge_matches_recompute():
        tables = reporting.merge_daily(warehouse)
        assert rows(tables["daily_agg"]) == rows(
            reports.compute_daily_counts(tables["attempts"], tables["responses"])
        )
        assert reporting.merge_daily(warehouse).version == tables.version

    assert_merge_matches_recompute()
    warehouse.commit(
        warehouse.current(), ChangeSet(append={"attempts": late_arriving_df})
    )
    assert_merge_matches_recompute()
    maintenance.repair_statuses(warehouse)
    assert_merge_matches_recompute()


def test_unparseable_stored_counters_default_to_zero(spark):
    stored_df = spark.sql(
        "SELECT 1 AS import_id, 'a' AS filename, DATE '2025-01-02' AS loaded_on, "
        "'many' AS rows_ok, '7.9' AS pairs, NULL AS pairs_processed"
    )
    assert rows(file_reports.build_file_report(stored_df)) == [
        (1, "a", "2025-01-02", 0, 7, 0, 7, 0, "-", 0, "-")
    ]


def test_quality_check_detects_incorrect_total_row(spark, daily):
    summary_df = reports.build_daily_summary(daily).filter("day <> '2025-03-31'")
    violations_df = quality.check_reports(
        daily,
        summary_df,
        reports.compute_message_distribution(daily),
        make_df(spark, "attempts", []),
    )
    assert dict(rows(violations_df))["total_row"] == 1


def test_stale_daily_table_fails_reconciliation(spark, daily):
    stale_df = daily.filter(daily.day == date(2025, 3, 31))
    reconciliation_df = quality.reconcile_daily_counts(
        stale_df,
        *(make_df(spark, name, TABLES[name]) for name in ("attempts", "responses")),
    )
    assert rows(reconciliation_df.filter("level = 'month'")) == [
        ("month", "2025-03", 1, 1, 0),
        ("month", "2025-04", 0, 2, -2),
    ]


def test_repair_and_seed_are_idempotent(warehouse_of):
    warehouse = warehouse_of(**TABLES)
    assert maintenance.repair_statuses(warehouse).count() == 2
    assert (
        maintenance.seed_catalog(warehouse).filter("change = 'inserted'").count() == 2
    )
    after_first_run = collect_tables(warehouse, "attempts", "responses")
    assert maintenance.repair_statuses(warehouse).isEmpty()
    assert set(rows(maintenance.seed_catalog(warehouse), "change")) == {("unchanged",)}
    assert collect_tables(warehouse, "attempts", "responses") == after_first_run


def test_cascade_delete_leaves_no_references_to_deleted_rows(warehouse_of):
    warehouse = warehouse_of(**TABLES)
    maintenance.cascade_delete(
        warehouse,
        {"customers": "vendor = 'vendor1'", "responses": "id = 2", "imports": "id = 1"},
    )
    tables = warehouse.current()
    assert rows(tables["attempts"], "id", "customer_id", "unit_id", "response_id") == [
        (2, 2, None, None),
        (3, 2, None, None),
    ]
    assert [
        rows(tables[name], "id")
        for name in ("customers", "units", "responses", "staged_rows")
    ] == [
        [],
        [],
        [(1,)],
        [(2,)],
    ]


def test_attributed_merge_reassigns_origin_to_newer_import(spark, warehouse_of):
    warehouse = warehouse_of(**TABLES)
    tables = reporting.merge_daily(warehouse, attributed=True)
    appends = {
        "staged_rows": make_df(
            spark, "staged_rows", [TABLES["staged_rows"][0] | {"id": 3, "import_id": 3}]
        ),
        "attempts": make_df(spark, "attempts", [TABLES["attempts"][0] | {"id": 4}]),
    }
    warehouse.commit(tables, ChangeSet(append=appends))
    merged_df = reporting.merge_daily(warehouse, attributed=True)["daily_agg"]
    assert rows(merged_df.filter("status = 'active'"), "origin", "qty") == [
        ("3.csv", 2)
    ]


def test_options_and_reconciliation_respect_filters(spark, warehouse_of):
    warehouse = warehouse_of(**TABLES)
    base_attempt = TABLES["attempts"][0]
    reporting.refresh_reports(warehouse, ["daily_agg"], attributed=True)
    assert rows(
        reporting.get_filter_options(warehouse, "vendor1"), "kind", "label", "qty"
    ) == [
        ("all", "all", 1),
        ("company", "north", 1),
        ("day", "2025-03-31", 1),
        ("month", "03/2025", 1),
        ("origin", "2.csv", 1),
    ]

    unaggregated_attempts = [
        base_attempt | {"id": 4, "status": "processing"},
        base_attempt | {"id": 5, "updated_at": APRIL},
    ]
    warehouse.commit(
        warehouse.current(),
        ChangeSet(
            append={"attempts": make_df(spark, "attempts", unaggregated_attempts)}
        ),
    )
    assert rows(
        reporting.reconcile_filters(warehouse, ReportFilter(companies="north")).filter(
            "kind <> 'day'"
        )
    ) == [
        ("both", MARCH.date(), "north", 1, 2, -1, 1, True),
        ("both", APRIL.date(), "north", 1, 2, -1, 0, False),
        ("company", None, "north", 2, 4, -2, 1, False),
    ]


def test_vendor_options_have_exact_counts_and_aggregate_before_explode(spark):
    days = None, date(2025, 3, 30), date(2025, 3, 31), date(2025, 4, 1)
    dimensions = "vendor", "day", "company", "origin", "status"
    combinations = product(
        [None, "v"],
        days,
        [None, "north", "all"],
        [None, "a.csv", "b.csv"],
        ["active", "inactive"],
    )
    daily_rows = [
        dict(zip(dimensions, combination), qty=n)
        for n, combination in enumerate(combinations)
        if n % 7 > 2
    ]
    rows_by_option = {}
    for row in daily_rows:
        day = row["day"] and row["day"].isoformat()
        values = row | {"day": day, "month": day and day[:7], "all": "all"}
        for kind in ("day", "month", "company", "origin", "all"):
            if values[kind]:
                rows_by_option.setdefault(
                    (row["vendor"], kind, values[kind]), []
                ).append(row)
    expected = {
        key: (
            len(group),
            sum(r["qty"] for r in group),
            *(len({r[name] for r in group} - {None}) for name in dimensions[1:4]),
        )
        for key, group in rows_by_option.items()
    }

    options_df = reports.build_vendor_options(make_df(spark, "daily_agg", daily_rows))
    actual = rows(options_df.drop("label"))
    assert (
        len(actual) == len(expected)
        and {row[:3]: row[3:] for row in actual} == expected
    )
    assert (
        "Aggregate"
        in options_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .partition("Generate")[2]
    )


def test_attributed_refresh_scales_shuffle_partitions_with_attempt_count(
    spark, warehouse_of, monkeypatch
):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    observed_values = []
    num_tasks = spark.sparkContext.defaultParallelism + 20
    attempts = [
        {"id": n, "customer_id": 1, "response_id": 1, "status": "active"}
        for n in range(2 * num_tasks)
    ]
    warehouse = warehouse_of(**TABLES | {"attempts": attempts})
    original_commit = warehouse.commit
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(
        warehouse,
        "commit",
        lambda *args: observed_values.append(spark.conf.get(conf_key, None))
        or original_commit(*args),
    )
    assert reporting.refresh_reports(warehouse, ["daily_agg"], attributed=True) == {}
    assert (observed_values, spark.conf.get(conf_key, None)) == ([str(num_tasks)], None)
    assert rows(
        reporting.get_filter_options(warehouse).filter("kind = 'all'"), "vendor", "qty"
    ) == [("vendor1", 2 * num_tasks)]
