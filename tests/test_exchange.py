"""Test how the exchange stream handles malformed files. All files are synthetic, and many are deliberately corrupt."""

import json
import os
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from holdercheck.plans.exchange import get_unresolved_rejected_files
from holdercheck.streaming.exchange import watch_exchange
from tests.support import NOW, collect_tables, uncommit_last_micro_batch, rows

SOUND = "CPF;UC;ATIVO\n1;2;S\n"
WITHOUT_UNIT = "CPF;ATIVO\n1;S\n"


def make_manifest(attempt_id):
    record = {"macro_id": attempt_id, "cpf": "1", "uc": "2"}
    return json.dumps(
        {"gerado_em": NOW.isoformat(), "total": 1, "registros": [record]}, indent=1
    )


class ExchangeHarness:
    """Runs the stream on a directory where batch ``n`` has claimed attempt ``n``. File mtimes are one second apart."""

    def __init__(self, warehouse, root):
        self.warehouse = warehouse
        self.folder = root / "in box"
        self.progress = root / "progress"
        self._seconds = count(1_700_000_000)

    def land(self, files):
        for name, content in files.items():
            path = self.folder / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
            os.utime(path, (0, next(self._seconds)))

    def catch_up(self, **options):
        directories = str(self.folder), str(self.progress)
        watch_exchange(
            self.warehouse, *directories, clock=lambda: NOW, **options
        ).awaitTermination()

    def answered(self):
        return [
            id_
            for (id_,) in rows(
                self.warehouse.current()["attempts"].filter("status = 'pending'"), "id"
            )
        ]


@pytest.fixture
def watched(warehouse_of, tmp_path):
    return ExchangeHarness(
        warehouse_of(
            attempts=[{"id": n, "status": "processing"} for n in range(1, 10)]
        ),
        tmp_path,
    )


def test_malformed_files_are_rejected_without_blocking_and_can_be_resent(watched):
    watched.land({f"batch_id={n}/m.json": make_manifest(n) for n in (1, 3, 4, 5, 8)})
    watched.land(
        {
            "batch_id=1/r.csv": WITHOUT_UNIT,
            "batch_id=2/m.json": make_manifest(2)[:-9],
            "batch_id=2/r.csv": SOUND,
            "batch_id=3/r.csv": 'CPF;UC;ATIVO;ERRO\n1;2;S;\n3;4;N;"cut o',
            "deep/down/batch_id=4/_r.csv": SOUND,
            "batch_id=5/r.csv": bytes(range(256)),
            "batch_id=6/m.json": '{"registros": [{"macro_id": "six"}]}',
            "batch_id=7/.m.JSON": make_manifest(7),
            "batch_id=7/r.csv": SOUND,
            "_draft-1/batch_id=8/r.csv": SOUND,
            "batches/batch_id=8/questions.csv": "CPF;UC\n1;2\n",
            "batch_id=9/m.json": "{}",
            "loose.csv": SOUND,
        }
    )
    watched.catch_up(max_rejects=None)
    tables = watched.warehouse.current()
    assert rows(tables["rejected_files"], "batch_id", "kind", "reason") == [
        (None, "results", "no batch folder"),
        (1, "results", "missing column"),
        (2, "manifest", "unreadable"),
        (3, "results", "unclosed quote"),
        (5, "results", "missing column"),
        (6, "manifest", "unreadable"),
        (9, "manifest", "unreadable"),
    ]
    assert (watched.answered(), rows(tables["held_results"], "batch_id")) == (
        [4, 7],
        [(2,)],
    )

    uncommit_last_micro_batch(watched.progress)
    watched.catch_up(max_rejects=None)
    assert watched.warehouse.current().version == tables.version

    watched.land(
        {
            "batch_id=1/r.csv": SOUND,
            "batch_id=2/again.json": make_manifest(2),
            "batch_id=3/again.csv": SOUND,
        }
    )
    watched.catch_up(max_rejects=None)
    assert watched.answered() == [1, 2, 3, 4, 7]
    assert (1,) not in rows(
        get_unresolved_rejected_files(watched.warehouse.current()), "batch_id"
    )


def test_appended_files_are_ingested_incrementally(watched):
    records = [{"macro_id": n, "cpf": "1", "uc": f"{n + 1}"} for n in (1, 2)]
    watched.land(
        {
            "batch_id=1/m.json": json.dumps(
                {"gerado_em": NOW.isoformat(), "registros": records}
            )
        }
    )
    watched.land(
        {"batch_id=1/r.csv": SOUND, "batch_id=3/m.json": "", "batch_id=3/r.csv": ""}
    )
    watched.catch_up()
    assert watched.answered() == [1]

    watched.land(
        {
            "batch_id=1/r.csv": f"{SOUND}1;3;N\n",
            "batch_id=3/m.json": make_manifest(3),
            "batch_id=3/r.csv": SOUND,
        }
    )
    watched.catch_up()
    tables = watched.warehouse.current()
    assert rows(tables["result_log"], "attempt_id", "line_no", "outcome") == [
        (1, 0, "applies"),
        (2, 1, "applies"),
        (3, 0, "applies"),
    ]
    assert rows(tables["archived_results"], "batch_id", "flag") == [
        (1, "N"),
        (1, "S"),
        (3, "S"),
    ]
    assert (
        watched.answered(),
        tables["attempts"].count(),
        tables["rejected_files"].count(),
    ) == ([1, 2, 3], 12, 0)

    watched.catch_up()
    assert watched.warehouse.current().version == tables.version


def test_hidden_directories_are_read_once_and_staging_directories_are_skipped(watched):
    committed_paths = [
        "_late/batch_id=1/r.csv",
        ".sync/_more/batch_id=2/_r.csv",
        "_by=me/batch_id=3/_n=1.csv",
    ]
    staging_paths = [
        f"{name}/batch_id=4/r.csv"
        for name in ("_temporary/0", ".sync/_draft-1", ".spark-staging-1")
    ]
    watched.land({f"batch_id={n}/m.json": make_manifest(n) for n in range(1, 5)})
    watched.land(
        dict.fromkeys(
            [*committed_paths, *staging_paths, "batch_id=4/_below/r.csv"], SOUND
        )
    )
    watched.catch_up()
    tables = watched.warehouse.current()
    accepted_df = tables["accepted_files"].filter("kind = 'results'")
    assert (watched.answered(), rows(accepted_df, "batch_id", "row_count")) == (
        [1, 2, 3],
        [(1, 1), (2, 1), (3, 1)],
    )
    assert rows(tables["rejected_files"], "reason") == [("no batch folder",)]


def test_stream_fails_after_three_consecutive_rejects_and_can_restart(watched):
    watched.land(
        {
            "batch_id=1/a.csv": WITHOUT_UNIT,
            "batch_id=1/b.csv": WITHOUT_UNIT,
            "batch_id=2/m.json": make_manifest(2),
        }
    )
    watched.land({"batch_id=1/c.csv": WITHOUT_UNIT, "batch_id=1/d.csv": WITHOUT_UNIT})
    watched.catch_up()

    watched.land({"batch_id=1/e.csv": WITHOUT_UNIT, "batch_id=2/r.csv": SOUND})
    with pytest.raises(StreamingQueryException, match="3 files in a row"):
        watched.catch_up()
    assert watched.answered() == [2]

    before_restart = collect_tables(watched.warehouse, "attempts", "rejected_files")
    watched.catch_up()
    assert (
        collect_tables(watched.warehouse, "attempts", "rejected_files")
        == before_restart
    )


def test_incoming_results_match_claims_without_scanning_attempt_history(
    spark, warehouse_of, tmp_path
):
    statuses = [
        (1, "processing"),
        (None, "processing"),
        (2, None),
        (3, "active"),
        (3, "active"),
    ]
    harness = ExchangeHarness(
        warehouse_of(
            attempts=[{"id": id_, "status": status} for id_, status in statuses]
        ),
        tmp_path,
    )
    files = {
        "batch_id=1/manifest.json": make_manifest(1),
        "batch_id=1/twice.csv": SOUND + "1;2;S\n;;\n",
    }
    harness.land(
        files | {"batch_id=2/early.csv": SOUND, "batch_id=9/no rows.csv": "CPF;UC\n"}
    )
    harness.catch_up()

    tables = harness.warehouse.current()
    expected_attempts = [
        (None, "processing"),
        (1, "pending"),
        (2, None),
        (3, "active"),
        (3, "active"),
        (4, "active"),
    ]
    assert rows(tables["attempts"], "id", "status") == expected_attempts
    assert rows(tables["result_log"], "line_no", "outcome") == [
        (0, "applies"),
        (1, "repeat"),
        (2, "missing id"),
    ]
    assert rows(tables["held_results"], "batch_id") == [(2,)]
    claims_df = spark.read.parquet(
        *tables.open_rows("attempts", "processing").inputFiles()
    )
    assert rows(claims_df, "id") == [(None,), (1,)]
