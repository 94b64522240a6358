"""Parse the manifests and result files that land in a watched directory, and accept or reject each by its content.

Both file types are read as text, so a malformed file cannot fail the read. Paths are not collected to the driver,
except for the few files that Spark's file source misses.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.operators.joins import broadcast_if_small, union_all
from holdercheck.schemas import conform_to_schema
from holdercheck.scratch import materialize, materialize_with_aggregates
from holdercheck.sources import batch_files
from holdercheck.sources.batch_files import (
    BATCH_HEADER,
    BATCH_ID_FROM_PATH,
    DELIVERY_NAME_PATTERN,
    MANIFEST_SCHEMA,
    RESULT_HEADER,
)
from holdercheck.sources.file_order import FILE_SPLIT_COLUMNS
from holdercheck.sources.filesystem import (
    FILE_STREAM_OPTIONS,
    Folder,
    decode_path,
    escape_glob,
    scan_paths,
)
from holdercheck.sources.quoted_csv import TEXT_OPTIONS, parse_csv

# A file that is overwritten in place is treated as a new file.
FILE_KEY = ["path", "modified_micros", "size"]

UNREADABLE = "unreadable"
NO_BATCH = "no batch folder"

# Matches JSON and CSV files, except the CSVs under ``batches``, which contain the lookup requests.
_WATCHED_PATH_PATTERN = r"^(?!.*/batches/[^/]+/[^/]+$).*\.(?i:json|csv)$"
_HIDDEN_FILE_GLOB = "{[_.]*,}.{[jJ][sS][oO][nN],[cC][sS][vV]}"

# Prefixes of the staging directories where this package's writers and Spark's keep uncommitted output.
_IN_PROGRESS_PREFIXES = ("_draft-", "_temporary", ".spark-staging-")

_UTF8_LINE_EXPR = "make_valid_utf8(value) AS value"


class ParsedFiles(NamedTuple):
    """New ``files``, each with a rejection ``reason`` (null if accepted), and the contents of the accepted ones."""

    files: DataFrame
    accepted: int
    rejected: int
    records: DataFrame
    results: DataFrame


def _with_file_metadata(scanned: DataFrame, *columns: str) -> DataFrame:
    metadata_df = scanned.selectExpr(
        *columns,
        *FILE_SPLIT_COLUMNS,
        "unix_micros(_metadata.file_modification_time) AS modified_micros",
        "_metadata.file_size AS size",
    )
    return metadata_df.withColumns(
        {
            "path": F.replace(
                decode_path(F.col("file_path")), F.lit(":///"), F.lit(":/")
            ),
            "batch_id": F.expr(BATCH_ID_FROM_PATH),
            "kind": F.expr("if(file_path ILIKE '%.json', 'manifest', 'results')"),
        }
    )


def stream_text(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of files arriving at any depth under ``path``, with their file metadata."""
    lines_df = spark.readStream.options(**FILE_STREAM_OPTIONS, **TEXT_OPTIONS).load(
        escape_glob(path), format="text"
    )
    return _with_file_metadata(
        lines_df.filter(F.col("_metadata.file_path").rlike(_WATCHED_PATH_PATTERN)),
        _UTF8_LINE_EXPR,
    )


def _list_hidden_paths(spark: SparkSession, folder: Folder) -> Iterator[str]:
    """Recursively yield the hidden files and directories that Spark's listing skips, except staging directories."""
    for depth in count():
        parent_glob = "[^_.]*/" * depth
        yield from folder.files_matching(parent_glob + _HIDDEN_FILE_GLOB)
        for hidden_dir in {
            entry.rpartition("/")[0]
            for entry in folder.matching(f"{parent_glob}[_.]*/*")
        }:
            if not hidden_dir.rpartition("/")[2].startswith(_IN_PROGRESS_PREFIXES):
                yield folder / hidden_dir
                yield from _list_hidden_paths(spark, Folder(spark, folder / hidden_dir))
        if not folder.has_match(f"{parent_glob}[^_.]*"):
            return


def read_missed_files(
    folder: Folder, known_files_df: DataFrame, streamed_df: DataFrame
) -> list[DataFrame]:
    """Read the lines of files that are neither in ``known_files_df`` in their current version nor in ``streamed_df``.

    ``stream_text`` reads each path only once and skips hidden ones. It therefore misses hidden files, files in hidden
    directories, and files that were populated, appended to or overwritten later. Executors compare the listing with
    the known files by size and modification time, so only the missed files are opened.
    """
    spark = known_files_df.sparkSession
    listings = scan_paths(
        spark,
        [folder.path, *_list_hidden_paths(spark, folder)],
        "binaryFile",
        ignoreMissingFiles=True,
    )
    listed_df = union_all(map(_with_file_metadata, listings)).filter(
        F.col("path").rlike(_WATCHED_PATH_PATTERN)
    )
    missed_df = (
        listed_df.join(known_files_df, FILE_KEY, "left_anti")
        .select("path")
        .subtract(streamed_df.select("path").distinct())
    )
    paths = [path for (path,) in missed_df.collect()]
    return [
        _with_file_metadata(lines_df, _UTF8_LINE_EXPR)
        for lines_df in scan_paths(
            spark, paths, "text", ignoreMissingFiles=True, **TEXT_OPTIONS
        )
    ]


def _parse_manifests(lines_df: DataFrame) -> DataFrame:
    """Parse manifest lines into one row per file, with the document's fields and any parse error in ``damage``."""
    indexed_df = lines_df.withColumn("place", F.monotonically_increasing_id())
    content_expr = "array_join(sort_array(collect_list(struct(file_block_start, place, value))).value, '\\n')"
    document = F.from_json(
        F.expr(content_expr),
        f"{MANIFEST_SCHEMA}, unread string",
        {"columnNameOfCorruptRecord": "unread"},
    )
    parsed_df = materialize(
        indexed_df.groupBy(*FILE_KEY, "batch_id", "kind").agg(
            document.alias("document")
        )
    )
    is_valid = """unread IS NULL AND registros IS NOT NULL
        AND (gerado_em IS NULL OR try_cast(gerado_em AS timestamp_ntz) IS NOT NULL)"""
    return parsed_df.selectExpr("* EXCEPT (document)", "document.*").selectExpr(
        "*",
        "bigint(array_size(registros)) AS row_count",
        f"if({is_valid}, NULL, '{UNREADABLE}') AS damage",
    )


def _with_result_metadata(lines_df: DataFrame) -> DataFrame:
    """Add ``file``, the logical file that a delivery's part file belongs to, and ``received_at``.

    ``received_at`` comes from the partition path, falling back to the modification time in the driver's time zone.
    """
    local_epoch = datetime(1970, 1, 1) + datetime.now().astimezone().utcoffset()
    partition_time = (
        "translate(regexp_extract(path, '/received_at=([^/]+)/'), '_', ':')"
    )
    modified_time = (
        f"timestampadd(MICROSECOND, modified_micros, TIMESTAMP_NTZ '{local_epoch}')"
    )
    return lines_df.withColumns(
        {
            "file": F.regexp_replace(
                "path", f"(/{DELIVERY_NAME_PATTERN.pattern}/.*/part-)[^/]+$", "$1"
            ),
            "received_at": F.expr(
                f"coalesce(try_cast({partition_time} AS timestamp_ntz), {modified_time})"
            ),
        }
    )


def parse_new_files(lines_df: DataFrame, known_files_df: DataFrame) -> ParsedFiles:
    """Parse the files in ``lines_df``, which must be materialized in scan order, excluding already known files.

    Result rows are indexed from 0 per logical file, across its part files. Rejected files contribute no content.
    """
    manifests_df = _parse_manifests(lines_df.filter("kind = 'manifest'"))
    parsed_results = parse_csv(
        _with_result_metadata(lines_df.filter("kind = 'results'")),
        RESULT_HEADER,
        list(BATCH_HEADER),
        "file",
    )
    file_exprs = (
        *FILE_KEY,
        "batch_id",
        "kind",
        "row_count",
        f"nvl2(batch_id, damage, '{NO_BATCH}') AS reason",
    )
    files_df = manifests_df.selectExpr(*file_exprs).union(
        parsed_results.files.selectExpr(*file_exprs)
    )
    files_df, counts = materialize_with_aggregates(
        files_df.join(known_files_df, FILE_KEY, "left_anti"),
        accepted=F.count_if(F.isnull("reason")),
        rejected=F.count("reason"),
    )
    accepted_paths_df = broadcast_if_small(
        files_df.filter("reason IS NULL").select("path"), counts["accepted"]
    )
    records_df = batch_files.manifest_records(
        batch_files.normalize_manifests(
            manifests_df.join(accepted_paths_df, "path", "left_semi")
        )
    )
    results_df = parsed_results.rows.join(
        accepted_paths_df, "path", "left_semi"
    ).withColumnRenamed("row_idx", "line_no")
    return ParsedFiles(
        files_df,
        **counts,
        records=records_df,
        results=conform_to_schema(results_df, "lookup_results"),
    )
