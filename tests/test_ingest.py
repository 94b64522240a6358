"""Tests for the staging and promotion jobs: reruns, restarts, dry runs and output tables.

The contact lists are synthetic.
"""

import pytest

from holdercheck.operators import entities, intake, joins
from holdercheck.plans import end_to_end, promotion
from holdercheck.sources.warehouse import ChangeSet
from tests.support import (
    EARLIER,
    CSV_HEADER,
    NOW,
    make_df,
    crash_at_commit,
    rows,
    override_spark_conf,
    tax_id,
    make_unit,
)

EXISTING_TABLES = {
    "imports": [
        {"id": 1, "filename": "b.csv", "status": "processing"},
        {"id": 2, "filename": "b.csv", "status": "processing"},
        {"id": 4, "filename": "known.csv", "status": "failed"},
    ],
    "staged_rows": [
        {
            "id": 9,
            "import_id": 1,
            "row_idx": 0,
            "verdict": "valid",
            "tax_id": "x",
            "unit": "x",
        }
    ],
    "customers": [{"id": 1, "tax_id": tax_id(1)}],
    "units": [
        {"id": 1, "customer_id": 1, "unit": make_unit(1)},
        {"id": 2, "customer_id": 1, "unit": make_unit(2)},
    ],
    "attempts": [
        {"id": 1, "customer_id": 1, "unit_id": 1, "status": "reprocess"},
        {"id": 5, "customer_id": 1, "unit_id": 2, "status": "active"},
    ],
    "phones": [{"id": 1, "customer_id": 2, "number": 1130000001}],
}


@pytest.fixture
def landing(tmp_path):
    files = {
        "a.csv": [
            f"{CSV_HEADER};DDD1;Telefone 1;End Logradouro",
            "First Name;2;7;11;3000-0001;Rua Um",
            "Second Name;2.0;8",
            "Dropped Copy;2;7;11;3000-0002;Rua Dois",
            "",
            "Too Long;2;9;;;;",
            "No Unit;2;none",
        ],
        "b.csv": [
            "Unidade (consumidora);CPF/CNPJ;Nome",
            "1;1;Renamed",
            "2;1;Renamed",
            "7;2;Later File",
        ],
        "known.csv": [CSV_HEADER, "Skipped;3;3"],
        "no unit.csv": ["Nome;CPF/CNPJ", "Rejected;4"],
    }
    landing_dir = tmp_path / "june"
    landing_dir.mkdir()
    for name, lines in files.items():
        (landing_dir / name).write_text("\n".join(lines))
    return landing_dir


def assert_ingested(warehouse):
    tables = warehouse.current()
    assert rows(
        tables["imports"],
        "id",
        "filename",
        "status",
        "total_rows",
        "rows_ok",
        "rows_failed",
        "finished_at",
    ) == [
        (2, "b.csv", "processing", None, None, None, None),
        (4, "known.csv", "failed", None, None, None, None),
        (5, "a.csv", "completed", 4, 2, 1, NOW),
        (6, "b.csv", "completed", 3, 3, 0, NOW),
    ]
    assert rows(
        tables["staged_rows"], "id", "import_id", "row_idx", "reason", "processed_at"
    ) == [
        *((10 + index, 5, index, None, NOW) for index in range(3)),
        (13, 5, 3, "invalid unit", None),
        *((14 + index, 6, index, None, NOW) for index in range(3)),
    ]
    # Id 2 is skipped because an orphaned phone row of a deleted customer still references it.
    assert rows(tables["customers"], "id", "tax_id", "name", "updated_at") == [
        (1, tax_id(1), None, EARLIER),
        (3, tax_id(2), "Second Name", NOW),
    ]
    assert rows(tables["units"], "id", "customer_id", "unit", "enabled")[2:] == [
        (3, 3, make_unit(7), True),
        (4, 3, make_unit(8), True),
    ]
    assert rows(
        tables["attempts"], "id", "customer_id", "unit_id", "status", "response_id"
    )[2:] == [
        (6, 3, 3, "pending", 4),
        (7, 3, 4, "pending", 4),
        (8, 1, 2, "pending", 4),
    ]
    assert rows(tables["phones"], "customer_id", "number", "kind") == [
        (2, 1130000001, None),
        (3, 1130000001, "landline"),
    ]
    assert rows(tables["addresses"], "customer_id", "unit_id", "street") == [
        (3, 3, "Rua Um")
    ]


def test_ingest_recovers_from_crash_at_each_commit(warehouse_of, landing):
    warehouse = warehouse_of(**EXISTING_TABLES)
    for expected_status in ("processing", "completed"):
        with crash_at_commit(2 if expected_status == "processing" else 3):
            end_to_end.ingest(warehouse, str(landing), NOW)
        assert (
            rows(warehouse.current()["imports"].filter("id > 4"), "status")
            == [(expected_status,)] * 2
        )
    end_to_end.ingest(warehouse, str(landing), NOW)
    assert_ingested(warehouse)


def get_shuffle_row_counts(plan):
    """Return the number of rows written by each shuffle in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    children = plan.children()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return get_shuffle_row_counts(
            plan.executedPlan() if node_type == "AdaptiveSparkPlanExec" else plan.plan()
        )
    node_counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if node_type == "ShuffleExchangeExec"
        else []
    )
    return node_counts + [
        count
        for index in range(children.size())
        for count in get_shuffle_row_counts(children.apply(index))
    ]


def test_load_too_large_to_broadcast_does_not_shuffle_existing_tables(
    spark, warehouse_of, monkeypatch
):
    load_size = joins.BROADCAST_ROWS + 2
    warehouse = warehouse_of(imports=[{"id": 1, "status": "completed"}])
    key_exprs = "string(id) AS tax_id", "string(id) AS unit"
    existing_df = spark.range(3 * load_size - 3).selectExpr(
        "id", *key_exprs, "id AS customer_id", "id AS unit_id", "id AS number"
    )
    staged_df = spark.range(0, 3 * load_size, 3).selectExpr(
        *key_exprs,
        "id",
        "id AS row_idx",
        "1 AS import_id",
        "'valid' AS verdict",
        *(
            f"if(id = 3, '1130000001', NULL) AS {name}"
            for name in ("phone_1", "street", "postal_code")
        ),
    )
    tables = dict.fromkeys(promotion.ENTITY_TABLES, existing_df) | {
        "staged_rows": staged_df
    }
    warehouse.commit(warehouse.current(), ChangeSet(append=tables))

    checkpointed_dfs = []
    original_checkpoint = type(existing_df).checkpoint
    monkeypatch.setattr(
        type(existing_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        totals = promotion.promote(warehouse, NOW, dry_run=True).totals()
    assert list(totals.values()) == [load_size, 0, 1, 1, 1, 1, 1]
    plans = [df._jdf.queryExecution().executedPlan() for df in checkpointed_dfs]
    assert sum("might_contain" in plan.toString() for plan in plans) == 4
    assert (
        load_size
        <= max(count for plan in plans for count in get_shuffle_row_counts(plan))
        < 1.1 * load_size
    )


def test_duplicate_key_resolves_to_lowest_id(spark):
    customers_df = make_df(
        spark, "customers", [{"id": id_, "tax_id": "1"} for id_ in (8, 3)]
    )
    units_df = make_df(
        spark, "units", [{"id": id_, "customer_id": 3, "unit": "2"} for id_ in (9, 4)]
    )
    staged_df = make_df(
        spark,
        "staged_rows",
        [{"tax_id": "1", "unit": "2"}, {"tax_id": None, "unit": "2"}],
    )
    assert rows(
        entities.resolve_keys(staged_df, customers_df, units_df),
        "customer_id",
        "unit_id",
    ) == [(None, None), (3, 4)]


def test_content_hash_depends_only_on_line_content_and_order(spark):
    files = {
        "a": {0: "x", 1: "y"},
        "same with gaps": {5: "x", 900_000: "y"},
        "swapped": {0: "y", 1: "x"},
        "longer": {0: "x", 1: "y", 2: ""},
        "joined": {0: "xy"},
    }
    records = [
        {"filename": name, "line_no": n, "line": line}
        for name, lines in files.items()
        for n, line in lines.items()
    ]
    hashes = dict(
        rows(intake.compute_content_hashes(make_df(spark, "contact_lines", records)))
    )
    assert hashes["a"] == hashes["same with gaps"]
    assert len(set(hashes.values())) == 4
