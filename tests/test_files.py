"""Tests for the file formats and the database connection, including compatibility with external readers and writers."""

import csv
import io
import json
import random
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from holdercheck.plans import access
from holdercheck.sources import batch_files, quoted_csv
from holdercheck.sources.database import Database
from holdercheck.sources.filesystem import Folder
from tests.support import EARLIER, NOW, make_df, rows, override_spark_conf, tax_id

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "2k",
    "spark.sql.files.openCostInBytes": "0",
}


def results(spark, batch_id, *tax_ids):
    records = [
        {"batch_id": batch_id, "line_no": line_no, "tax_id": tax_id}
        for line_no, tax_id in enumerate(tax_ids)
    ]
    return make_df(spark, "lookup_results", records)


def test_results_round_trip_preserves_special_characters_and_row_order(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        ";",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "ç",
        "0",
        "null",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    input_rows = [
        (
            7,
            line_no,
            *("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(5)),
        )
        for line_no in range(3000)
    ]
    column_names = ["batch_id", "line_no", *batch_files.RESULT_HEADER.values()]
    with override_spark_conf(spark, MANY_TASKS_CONF):
        batch_files.write_results(
            make_df(
                spark,
                "lookup_results",
                [dict(zip(column_names, row)) for row in input_rows],
            ),
            str(tmp_path),
        )
    assert rows(batch_files.read_results(spark, str(tmp_path))) == input_rows

    csv_reader_rows = []
    for part_file in sorted(tmp_path.glob("*/batch_id=7/part-*.csv")):
        assert part_file.read_bytes().startswith(b"\xef\xbb\xbfCPF;UC;PN;ATIVO;ERRO\n")
        with part_file.open(encoding="utf-8-sig", newline="") as file:
            csv_reader_rows += list(csv.reader(file, delimiter=";"))[1:]
    assert csv_reader_rows == [list(row[2:]) for row in input_rows]


def test_write_results_appends_to_or_overwrites_existing_results(spark, tmp_path):
    (tmp_path / "batch_id=1").mkdir()
    (tmp_path / "batch_id=1" / "by hand.csv").write_text("uc;cpf\n9;a\n")
    batch_files.write_results(results(spark, 1, "b", "c"), str(tmp_path))
    batch_files.write_results(
        results(spark, 1, "d").union(results(spark, 2, "e")), str(tmp_path)
    )
    actual = rows(
        batch_files.read_results(spark, str(tmp_path)), "batch_id", "row_idx", "tax_id"
    )
    assert actual == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (1, 3, "d"), (2, 0, "e")]

    batch_files.write_results(results(spark, 1, "f"), str(tmp_path), append=False)
    assert rows(
        batch_files.read_results(spark, str(tmp_path)), "row_idx", "tax_id"
    ) == [(0, "f")]


def test_read_results_accepts_padded_lowercase_or_incomplete_headers(spark, tmp_path):
    path = tmp_path / "results.csv"
    path.write_text(" cpf ;extra;UC ;ativo\r\n012;x;34;S\r\n", encoding="utf-8-sig")
    assert rows(batch_files.read_results(spark, str(path), batch_id=5)) == [
        (5, 0, "012", "34", "", "S", "")
    ]
    with pytest.raises(PySparkException, match="no batch id"):
        batch_files.read_results(spark, str(path)).collect()


def test_read_results_raises_on_missing_identifier_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CPF;PN\n1;2\n")
    with pytest.raises(ValueError, match="UC"):
        batch_files.read_results(spark, str(tmp_path), batch_id=1)


def test_read_results_resolves_columns_by_name_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CPF;UC\n1;2\n")
    (tmp_path / "b.csv").write_text("UC;CPF\n4;3\n")
    results_df = batch_files.read_results(spark, str(tmp_path), batch_id=1)
    assert rows(results_df, "row_idx", "tax_id", "unit") == [
        (0, "1", "2"),
        (1, "3", "4"),
    ]


def test_read_results_raises_on_unclosed_quote(spark, tmp_path):
    (tmp_path / "a.csv").write_text('CPF;UC;ERRO\n1;2;"cut\no')
    with pytest.raises(ValueError, match="unclosed quote in .*a.csv"):
        batch_files.read_results(spark, str(tmp_path), batch_id=1)


@pytest.mark.parametrize("quotes", [1, 30])
def test_large_file_read_in_splits_matches_csv_module(spark, tmp_path, quotes):
    # Random text with unbalanced quotes and all three line endings, plus a value that spans several input splits.
    tokens = ['"', ';"', ";", "\n", "\r\n", "\r", "çã"]
    weights = [quotes, quotes, 40, 20, 9, 2, 90]
    random_text = "".join(random.Random(quotes).choices(tokens, weights, k=12_000))
    text = (
        "\n" * 2500
        + 'CPF;UC;PN;ATIVO;ERRO\r\n1;"'
        + 'a line;""of"" it\n\n' * 500
        + f'"\n{random_text}x"\nlast'
    )
    (tmp_path / "large.csv").write_bytes(text.encode())
    records = list(
        filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    )[1:]

    with override_spark_conf(spark, MANY_TASKS_CONF), mock.patch.object(
        quoted_csv, "_lines", wraps=quoted_csv._lines
    ) as lines_spy:
        actual = rows(
            batch_files.read_results(spark, str(tmp_path / "large.csv"), batch_id=1)
        )
        assert (
            lines_spy.call_args.args[0]
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 15
        )
    assert actual == [
        (1, index, *(record + [""] * 5)[:5]) for index, record in enumerate(records)
    ]


def test_read_batches_decodes_latin_1(spark, tmp_path):
    (tmp_path / "batch.csv").write_text("CPF;UC\nnº 1;02\n", encoding="latin-1")
    assert rows(
        batch_files.read_batches(spark, str(tmp_path / "batch.csv"), batch_id=3)
    ) == [(3, 0, "nº 1", "02")]


def test_write_manifests_writes_one_record_per_line_in_order(spark, tmp_path):
    positions = random.Random(0).sample(range(300), 300)
    records = [
        {
            "batch_id": min(n, 1),
            "pos": n,
            "claimed_at": NOW,
            "attempt_id": -n,
            "tax_id": '"]}\n',
            "unit": "2",
        }
        for n in positions
    ]
    with override_spark_conf(
        spark, MANY_TASKS_CONF | {"spark.sql.files.maxRecordsPerFile": "7"}
    ):
        batch_files.write_manifests(
            make_df(spark, "manifest_records", records).repartition(5),
            str(tmp_path / "a [b]"),
        )
    for batch_id, ids in enumerate([[0], [-n for n in range(1, 300)]]):
        (file,) = (tmp_path / "a [b]").glob(f"batch_id={batch_id}/part-*.json")
        manifest = json.loads(file.read_text())
        assert [
            (record["macro_id"], record["cpf"]) for record in manifest["registros"]
        ] == [(n, '"]}\n') for n in ids]
        assert (manifest["gerado_em"], manifest["dry_run"]) == (NOW.isoformat(), False)
        assert manifest["total"] == len(file.read_text().splitlines()) == len(ids)


def test_write_manifests_avoids_per_file_renames_on_driver(spark, tmp_path):
    records_df = make_df(
        spark,
        "manifest_records",
        [{"batch_id": n, "pos": 0, "tax_id": " \t\\ #"} for n in range(20)],
    )
    with mock.patch.object(
        Folder, "publish", autospec=True, side_effect=Folder.publish
    ) as publish_spy:
        batch_files.write_manifests(records_df, str(tmp_path / "manifests"))
    written = [
        json.loads(path.read_text())["registros"]
        for path in tmp_path.glob("manifests/batch_id=*/*.json")
    ]
    assert (written, publish_spy.call_count) == ([[{"cpf": " \t\\ #"}]] * 20, 1)


def test_reads_pretty_printed_manifest(spark, tmp_path):
    record = {
        "macro_id": 2**63 - 1,
        "cpf": "007",
        "uc": "08",
        "status_atual": "pending",
    }
    manifest = {
        "gerado_em": "2025-03-09T02:30:00.5",
        "total": 1,
        "dry_run": False,
        "registros": [record],
    }
    (tmp_path / "manifest.json").write_text(json.dumps(manifest, indent=2))
    actual = rows(
        batch_files.read_manifest_records(
            spark, str(tmp_path / "manifest.json"), batch_id=4
        )
    )
    assert actual == [
        (
            4,
            0,
            datetime(2025, 3, 9, 2, 30, 0, 500_000),
            2**63 - 1,
            "007",
            "08",
            "pending",
        )
    ]


def test_import_from_database_is_idempotent(spark, warehouse_of):
    warehouse = warehouse_of(customers=[{"id": 1, "tax_id": "stored"}])
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_settings(spark)
    database = Database.from_settings(spark, or_embedded=True)
    database.append(
        spark.range(1, 3).selectExpr("id", "string(id * 7) AS code"), "clients"
    )
    for _ in range(2):
        tables = access.import_from_database(
            warehouse,
            database,
            "customers",
            'SELECT "id", "code" AS "tax_id" FROM clients',
            NOW,
        )
    assert rows(tables["customers"], "id", "tax_id", "created_at") == [
        (1, "stored", EARLIER),
        (2, tax_id(14), NOW),
    ]


def test_database_supports_appends_and_partitioned_reads(spark):
    records = [
        {"id": id_, "name": "Ação" if id_ % 2 else None, "birth_date": date(1931, 2, 3)}
        for id_ in range(20)
    ]
    customers_df = make_df(spark, "customers", records)
    database = Database.from_settings(spark, or_embedded=True)
    database.append(customers_df.filter("id < 5"), "people")
    database.append(customers_df.filter("id >= 5"), "people")
    assert rows(database.read_table(spark, "people")) == rows(customers_df)

    query_df = database.read_query(
        spark, 'SELECT * FROM people WHERE "id" > 2', split_by="id"
    )
    assert rows(query_df) == rows(customers_df.filter("id > 2"))
    assert (
        query_df.selectExpr("spark_partition_id()").distinct().count()
        == database.connections
    )
