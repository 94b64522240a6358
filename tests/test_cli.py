import re

import pytest

from holdercheck import cli
from tests.support import (
    CSV_HEADER,
    NOW,
    make_queue_tables,
    make_result_page,
    make_unit,
    write_tables,
)

PAGES = [
    {
        "page_id": 1,
        "tax_id": "1",
        "unit": make_unit(1),
        "fetched_at": NOW,
        "html": make_result_page("700"),
    }
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command on the test warehouse and returns stdout without table padding."""

    def run_command(*args):
        cli.main(
            [
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--now",
                NOW.isoformat(),
                *map(str, args),
            ]
        )
        return re.sub(r" +\|", "|", capsys.readouterr().out)

    return run_command


def test_end_to_end_from_empty_warehouse_to_dashboard(run, tmp_path):
    (tmp_path / "list.csv").write_text(f"{CSV_HEADER}\nA;1;1\nB;2;2\n")
    pages_path = write_tables(tmp_path, lookup_pages=PAGES)["lookup_pages"]
    assert "|4|Awaiting processing|pending|inserted|" in run("init")
    assert "|list.csv|3|NULL|NULL|load|" in run("inspect", tmp_path)
    with pytest.raises(SystemExit, match="--service"):
        run("cycle")

    first_output = run("run", tmp_path, "--pages", pages_path)
    assert "|list.csv|2025-07-01|2|2|1|1|1|100.0%|0|0.0%|" in first_output
    assert run("run", tmp_path, "--pages", pages_path) == first_output
    assert "|Installation active|1|1|" in run("dashboard", "--months", "2025-07")
    assert run("export", tmp_path / "export") == "1 pairs exported\n"
    assert not re.search(r"\|[1-9]\d*\|", run("audit"))


def test_cycle_steps_run_as_separate_commands(run, tmp_path):
    write_tables(tmp_path / "snapshot", lookup_pages=PAGES, **make_queue_tables(1, 2))
    run("init", "--snapshot", tmp_path / "snapshot", "--partition")
    exchange_dir = run("claim", "--size", 1).split()[-1]
    assert "|S|1|" in run("lookup", exchange_dir)
    assert "|applies|1|" in run(
        "apply", f"{exchange_dir}/manifests", f"{exchange_dir}/results"
    )
    assert "|700|2|" in run(
        "sql",
        "SELECT partner_no, (SELECT count(*) FROM pending_pairs) FROM active_holders",
    )
    assert run("release") == "0 claims released\n"
    assert "|customers|1|tax_id|deleted|00000000001|NULL|" in run(
        "erase", "id = 1", "--preview"
    )
    assert "|attempts|deleted|2|" in run("erase", "id = 1")


def test_diff_compares_two_table_versions(run, tmp_path):
    version_paths = [
        write_tables(tmp_path / name, units=[{"id": 1, "unit": name}])["units"]
        for name in ("old", "new")
    ]
    assert "|1|unit|updated|old|new|" in run("diff", *version_paths)


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([name, "--help"])
    assert cli.COMMANDS[name][0].__doc__.split()[0] in capsys.readouterr().out
