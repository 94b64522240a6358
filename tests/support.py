"""Test helpers and builders for small tables. All names, numbers and addresses in the tests are synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdercheck.schemas import SCHEMAS, columns
from holdercheck.sources.warehouse import Warehouse

NOW = datetime(2025, 7, 1)
EARLIER = datetime(2025, 6, 1)
CSV_HEADER = "Nome;CPF/CNPJ;Unidade (consumidora)"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_COLUMN_DEFAULTS = {
    "created_at": EARLIER,
    "updated_at": EARLIER,
    "claimed_at": NOW,
    "received_at": NOW,
    "extracted": False,
}


def make_arrow_table(table_name, records):
    """Build an Arrow table with a warehouse table's schema. Omitted fields use ``_COLUMN_DEFAULTS`` or are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in columns(table_name).items()
        ]
    )
    return pa.Table.from_pylist(
        [_COLUMN_DEFAULTS | record for record in records], schema
    )


def make_df(spark, table_name, records):
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def texts(spark, values):
    """Return a DataFrame with each value in ``text`` and its index in ``place``."""
    return spark.createDataFrame(
        pa.table({"place": range(len(values)), "text": pa.array(values, pa.string())})
    )


def evaluate(spark, expression, values):
    """Evaluate an expression over the ``text`` column for each value, in input order."""
    return [
        row[0]
        for row in texts(spark, values).orderBy("place").select(expression).collect()
    ]


def write_tables(directory, **tables):
    directory.mkdir(parents=True, exist_ok=True)
    paths = {name: str(directory / f"{name}.parquet") for name in tables}
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), paths[name])
    return paths


def write_to_inbox(inbox_dir, table_name, records):
    """Write the records as a new Parquet file in a stream's input directory."""
    inbox_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet",
    )


def rows(df, *cols):
    """Collect the rows as sorted tuples, nulls first."""
    collected = [tuple(row) for row in (df.select(*cols) if cols else df).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_tables(warehouse, *table_names):
    tables = warehouse.current()
    return {name: rows(tables[name]) for name in table_names}


def count_rows_written(warehouse, table_name):
    """Count the rows in all of a table's data files, including rows that are not in the current version."""
    table_dir = Path((warehouse.root / table_name).removeprefix("file:"))
    return sum(
        pq.read_metadata(path).num_rows for path in table_dir.rglob("part-*.parquet")
    )


def uncommit_last_micro_batch(checkpoint_dir):
    """Delete the checkpoint's last commit log entry to simulate a crash right after the sink finished writing."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink()


def run_sql(snapshot_dir, sql):
    """Run a DuckDB query against a snapshot and return one dict per row."""
    with duckdb.connect() as connection:
        for path in snapshot_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result_rows = connection.execute(sql).fetchall()
        return [
            dict(zip((column[0] for column in connection.description), row))
            for row in result_rows
        ]


def assert_same_records(actual, expected):
    """Assert that the records match, including column names and Python types, ignoring row order."""
    actual = Counter(map(repr, actual))
    expected = Counter(map(repr, expected))
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


class SimulatedCrash(BaseException):
    """Simulates process termination. Extends ``BaseException`` to bypass the library's exception handlers."""


@contextmanager
def crash_at_commit(number):
    """Crash the enclosed job after it writes its ``number``-th commit but before it publishes that commit."""
    original_publish = Warehouse._publish
    allowed_calls = iter(range(1, number))

    def publish_or_crash(warehouse, tables):
        if next(allowed_calls, None) is None:
            raise SimulatedCrash
        return original_publish(warehouse, tables)

    with mock.patch.object(Warehouse, "_publish", publish_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


@contextmanager
def override_spark_conf(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def tax_id(number):
    return f"{number:011d}"


def make_unit(number):
    return f"{number:010d}"


def make_queue_tables(*pair_ids):
    """Build tables with a pending attempt per given pair, in order. Pair ``n`` is customer ``n`` with unit ``n``."""
    return {
        "customers": [{"id": n, "tax_id": tax_id(n)} for n in set(pair_ids)],
        "units": [
            {"id": n, "customer_id": n, "unit": make_unit(n)} for n in set(pair_ids)
        ],
        "attempts": [
            {
                "id": attempt_id,
                "customer_id": n,
                "unit_id": n,
                "response_id": 4,
                "status": "pending",
            }
            for attempt_id, n in enumerate(pair_ids, start=1)
        ],
    }


def make_result_page(partner_no, status="Ativo"):
    row = f"<tr><td>1</td><td>2</td><td>{partner_no}</td><td>{status}</td></tr>"
    return f'<html><body><table id="resultadoTable"><tbody>{row}</tbody></table></body></html>'
