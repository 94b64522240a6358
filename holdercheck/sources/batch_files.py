"""Readers and writers for the files exchanged with lookup workers: batch CSVs, their manifests and result CSVs.

Each file type has its own directory, partitioned by ``batch_id=<n>``, so a single Spark job can read or write
any number of batches. A large batch is split into numbered part files, each a complete CSV with a
header. The readers also accept files outside this layout, in which case the batch id must be passed explicitly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck import schemas
from holdercheck.functions.text import BYTE_ORDER_MARK
from holdercheck.operators.joins import union_all
from holdercheck.sources.file_order import FILE_SPLIT_COLUMNS
from holdercheck.sources.filesystem import Folder, escape_glob, scan_paths
from holdercheck.sources.quoted_csv import TEXT_OPTIONS, parse_csv

# Headers of the two CSV formats, mapped to internal column names.
BATCH_HEADER = {"CPF": "tax_id", "UC": "unit"}
RESULT_HEADER = {**BATCH_HEADER, "PN": "partner_no", "ATIVO": "flag", "ERRO": "error"}

# Schema of a manifest JSON document.
MANIFEST_SCHEMA = """gerado_em string, total bigint, dry_run boolean,
    registros array<struct<macro_id: bigint, cpf: string, uc: string, status_atual: string>>"""

# Name pattern of the directories ``write_results`` publishes, and SQL that extracts the batch id from a file path.
DELIVERY_NAME_PATTERN = re.compile(r"\d{8}-(?:append|afresh)")
BATCH_ID_FROM_PATH = (
    "try_cast(regexp_extract(file_path, '/batch_id=(-?[0-9]+)/[^/]+$') AS bigint)"
)

_RECORDS_SCHEMA = (
    "array<struct<attempt_id: bigint, tax_id: string, unit: string, status: string>>"
)
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Only Spark's CSV writer lets tasks set a ``.json`` extension. The JSON has no raw tabs, so nothing gets quoted.
_JSON_LINES_OPTIONS = {
    **_CSV_OPTIONS,
    "header": False,
    "sep": "\t",
    "escapeQuotes": False,
    "extension": "json",
}


@dataclass(frozen=True)
class Exchange:
    """The batch, manifest and result directories of one claim."""

    root: str

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def manifests(self) -> str:
        return f"{self.root}/manifests"

    @property
    def results(self) -> str:
        return f"{self.root}/results"


def conform_header(
    df: DataFrame, header: Mapping[str, str] = RESULT_HEADER
) -> DataFrame:
    """Rename a file's columns to the internal names, ignoring case, surrounding whitespace and a byte order mark.

    Both identifier columns are required. Any other missing column is filled with empty strings.
    """
    bom_pattern = f"^(?:{BYTE_ORDER_MARK}|{BYTE_ORDER_MARK.encode().decode('latin-1')})"
    names: list[str] = []
    for raw_name in df.columns:
        internal_name = header.get(
            re.sub(bom_pattern, "", raw_name).strip().strip('"').upper()
        )
        names.append(
            raw_name
            if internal_name is None or internal_name in names
            else internal_name
        )
    if missing := [
        source_name
        for source_name, internal_name in BATCH_HEADER.items()
        if internal_name not in names
    ]:
        raise ValueError(f"missing required column: {', '.join(missing)}")
    return df.toDF(*names).withColumns(
        {name: F.lit("") for name in header.values() if name not in names}
    )


def _resolve_batch_id(default_id: int | None) -> Column:
    """Extract the batch id from the file path, falling back to ``default_id``."""
    fallback = (
        "raise_error('no batch id was given for ' || file_path)"
        if default_id is None
        else default_id
    )
    return F.expr(f"coalesce({BATCH_ID_FROM_PATH}, {fallback})")


def _read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    header: Mapping[str, str],
    batch_id: int | None,
    decode_expr: str,
) -> DataFrame:
    """Read CSV rows, indexed from 0 per batch across all its files, with external files ordered before deliveries.

    ``decode_expr`` is SQL that decodes the raw bytes of a line in ``value``. A malformed file raises ``ValueError``.
    """
    if not paths:
        empty_df = schemas.empty_table(spark, "lookup_results")
        return empty_df.selectExpr("batch_id", "line_no AS row_idx", *header.values())
    scans = scan_paths(spark, paths, "text", **TEXT_OPTIONS)
    lines_df = union_all(
        scan_df.selectExpr(f"{decode_expr} AS value", *FILE_SPLIT_COLUMNS)
        for scan_df in scans
    )
    is_delivery = F.col("file_path").rlike(f"/{DELIVERY_NAME_PATTERN.pattern}/")
    lines_df = lines_df.withColumns(
        {"batch_id": _resolve_batch_id(batch_id), "is_ours": is_delivery}
    )
    parsed = parse_csv(
        lines_df, header, list(BATCH_HEADER), "batch_id", first_by=["is_ours"]
    )
    if parsed.complaint:
        raise ValueError(parsed.complaint)
    return parsed.rows.select("batch_id", "row_idx", *header.values())


def write_csv(
    df: DataFrame,
    path: str,
    header: Mapping[str, str],
    sort_cols: Sequence[str],
    prefix: str = "",
) -> None:
    """Write ``df`` as CSV, sorted by ``sort_cols`` and partitioned by all but the last of them."""
    (first_header, *other_headers), partition_cols = header, sort_cols[:-1]
    renamed_df = (
        df.orderBy(*sort_cols)
        .select(*partition_cols, *header.values())
        .toDF(*partition_cols, prefix + first_header, *other_headers)
    )
    renamed_df.write.options(**_CSV_OPTIONS, emptyValue="").partitionBy(
        *partition_cols
    ).csv(path)


def write_batches(records: DataFrame, path: str) -> None:
    """Write the (tax_id, unit) pairs of manifest records as UTF-8 batch CSVs, in queue order."""
    write_csv(records, path, BATCH_HEADER, ["batch_id", "pos"])


def read_batches(
    spark: SparkSession, path: str, batch_id: int | None = None
) -> DataFrame:
    """Read ``batch_id``, ``row_idx``, ``tax_id`` and ``unit`` from batch files.

    Lines that are valid UTF-8, such as those from ``write_batches``, are decoded as UTF-8. All others fall back
    to Latin-1, the encoding lookup workers use for their batch files.
    """
    folder = Folder(spark, path)
    paths = [folder.path] if folder.is_file() or folder.has_match("[^_.]*") else []
    decode_expr = (
        "coalesce(try_validate_utf8(value), decode(binary(value), 'ISO-8859-1'))"
    )
    return _read_csv(spark, paths, BATCH_HEADER, batch_id, decode_expr)


def write_results(
    results_df: DataFrame, path: str, append: bool = True, dated: bool = False
) -> None:
    """Write results in ``line_no`` order, either appending to or superseding the earlier results at ``path``.

    Each call atomically publishes one numbered delivery directory. ``append=False`` only hides earlier
    deliveries from ``read_results``; they are not deleted because lookups are expensive. The byte order mark
    makes spreadsheets open the files as UTF-8. With ``dated``, the output is also partitioned by
    ``received_at``, with one file per batch and timestamp.
    """
    folder = Folder(results_df.sparkSession, path)
    staging_name = folder.draft_name()
    sort_cols = ["batch_id", "line_no"]
    if dated:
        results_df = results_df.withColumn(
            "received_at", F.expr("translate(string(received_at), ' :', 'T_')")
        )
        sort_cols = ["received_at", *sort_cols]
    write_csv(
        results_df,
        folder / staging_name,
        RESULT_HEADER,
        sort_cols,
        prefix=BYTE_ORDER_MARK,
    )
    last_seq = max(
        (
            int(name[:8])
            for name in folder.names()
            if DELIVERY_NAME_PATTERN.fullmatch(name)
        ),
        default=0,
    )
    folder.publish(
        staging_name, f"{last_seq + 1:08d}-{'append' if append else 'afresh'}"
    )


def _list_result_paths(folder: Folder) -> list[str]:
    """List the external result files and the deliveries to read, skipping any that have been superseded."""
    if folder.is_file():
        return [folder.path]
    names = folder.names()
    external_paths = [
        folder / name
        for name in names
        if name.lower().endswith(".csv")
        or folder.has_match(f"{escape_glob(name)}/[^_.]*.csv")
    ]
    external_paths += [
        *folder.files_matching("[_.]*.csv"),
        *folder.files_matching("[^_.]*/[_.]*.csv"),
    ]
    delivery_paths: list[str] = []
    for name in filter(DELIVERY_NAME_PATTERN.fullmatch, names):
        if name.endswith("afresh"):
            external_paths, delivery_paths = [], []
        if folder.has_match(f"{name}/*=*"):
            delivery_paths.append(folder / name)
    return external_paths + delivery_paths


def read_results(
    spark: SparkSession, path: str, batch_id: int | None = None
) -> DataFrame:
    """Read ``batch_id``, ``row_idx`` and the five result columns, the latter as strings with '' for empty values.

    Each file is parsed using its own header, and large files are split across tasks. A file with a missing
    identifier column or an unterminated quoted field raises ``ValueError``.
    """
    return _read_csv(
        spark,
        _list_result_paths(Folder(spark, path)),
        RESULT_HEADER,
        batch_id,
        "make_valid_utf8(value)",
    )


def build_manifest_lines(records: DataFrame) -> DataFrame:
    """Serialize each batch as a JSON object with one line per record, returning ``batch_id``, ``place`` and ``line``.

    ``dry_run`` is always false because dry runs do not write a manifest.
    """
    batch_window = "PARTITION BY batch_id"
    numbered_df = records.selectExpr(
        "batch_id",
        "struct(attempt_id AS macro_id, tax_id AS cpf, unit AS uc, status AS status_atual) AS record",
        f"row_number() OVER ({batch_window} ORDER BY pos, attempt_id, tax_id, unit, status) AS place",
        f"replace(string(min(claimed_at) OVER ({batch_window})), ' ', 'T') AS gerado_em",
        f"count(*) OVER ({batch_window}) AS total",
    )
    to_json_expr = "to_json({}, map('ignoreNullFields', 'true'))".format
    metadata_expr = to_json_expr("struct(gerado_em, total, false AS dry_run)")
    prefix_expr = f"""trim(TRAILING '}}' FROM {metadata_expr}) || ',"registros":['"""
    line_expr = f"concat(if(place = 1, {prefix_expr}, ''), {to_json_expr('record')}, if(place = total, ']}}', ',')) AS line"
    return numbered_df.selectExpr("batch_id", "place", line_expr)


def write_manifest_lines(lines_df: DataFrame, path: str) -> None:
    """Atomically write the output of ``build_manifest_lines`` to a new directory."""
    spark = lines_df.sparkSession
    parent_path, _, name = Folder(spark, path).path.rpartition("/")
    parent = Folder(spark, f"{parent_path}/")
    staging_name = Folder.draft_name()
    sorted_df = lines_df.sortWithinPartitions("batch_id", "place").select(
        "batch_id", "line"
    )
    sorted_df.write.options(**_JSON_LINES_OPTIONS, maxRecordsPerFile=0).partitionBy(
        "batch_id"
    ).csv(parent / staging_name)
    parent.publish(staging_name, name)


def write_manifests(records: DataFrame, path: str) -> None:
    """Write one JSON manifest per batch, mapping each pair to its claimed attempt.

    A batch is never aggregated into a single row, so large ones can spill to disk. Tasks set the final file names.
    """
    write_manifest_lines(build_manifest_lines(records), path)


def normalize_manifests(documents_df: DataFrame) -> DataFrame:
    """Convert ``MANIFEST_SCHEMA`` documents, with their ``batch_id``, to the internal column names and types."""
    return documents_df.selectExpr(
        "batch_id",
        "CAST(gerado_em AS timestamp_ntz) AS claimed_at",
        "total",
        "dry_run",
        f"CAST(registros AS {_RECORDS_SCHEMA}) AS records",
    )


def manifest_records(manifests_df: DataFrame) -> DataFrame:
    """Explode manifests into one row per record, matching the ``manifest_records`` table schema."""
    records_df = manifests_df.selectExpr(
        "batch_id", "claimed_at", "posexplode(records) AS (pos, record)"
    )
    return records_df.selectExpr(
        "batch_id", "bigint(pos) AS pos", "claimed_at", "record.*"
    )


def read_manifests(
    spark: SparkSession, path: str, batch_id: int | None = None
) -> DataFrame:
    """Read one row per manifest, pretty-printed or not. A malformed file fails fast instead of matching nothing."""
    (documents_df,) = scan_paths(
        spark, [path], "json", MANIFEST_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    return normalize_manifests(
        documents_df.selectExpr("*", *FILE_SPLIT_COLUMNS).withColumn(
            "batch_id", _resolve_batch_id(batch_id)
        )
    )


def read_manifest_records(
    spark: SparkSession, path: str, batch_id: int | None = None
) -> DataFrame:
    """Read the manifests at ``path`` as ``manifest_records`` rows."""
    return manifest_records(read_manifests(spark, path, batch_id))
