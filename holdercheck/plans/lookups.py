"""Look up the pairs in exported batches and write the answers to result files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.operators.entities import PAIR_KEY
from holdercheck.operators.joins import broadcast_if_small, join_summary, union_all
from holdercheck.operators.lookup import Resolver, resolve_records
from holdercheck.scratch import (
    materialize,
    materialize_with_aggregates,
    new_scratch_path,
)
from holdercheck.sources.batch_files import (
    Exchange,
    read_batches,
    read_results,
    write_results,
)
from holdercheck.sources.filesystem import Folder

log = logging.getLogger(__name__)


def run_batch_lookups(
    spark: SparkSession,
    exchange: Exchange,
    resolver: Resolver,
    resume: bool = True,
    save_every: int | None = None,
) -> DataFrame:
    """Look up the batches in an exchange folder, and return the new answers with their ``row_idx`` and ``tries``.

    Results are written in batch order, so a batch resumes at the offset given by its existing result count.
    If ``resume`` is false, existing results are overwritten. Set ``save_every`` for a slow or expensive resolver:
    answers are then checkpointed every ``save_every`` rows per batch, so a failure loses at most one chunk.
    """
    if not Folder(spark, exchange.batches).exists():
        raise FileNotFoundError(exchange.batches)
    records = read_batches(spark, exchange.batches)
    if resume:
        result_counts = (
            read_results(spark, exchange.results).groupBy("batch_id").count()
        )
        records = join_summary(records, result_counts, ["batch_id"])
    offset_sql = "row_idx - nvl(count, 0)" if resume else "row_idx"
    chunk_sql = f"({offset_sql}) DIV {save_every}" if save_every else "0"
    remaining, stats = materialize_with_aggregates(
        records.filter(f"{offset_sql} >= 0").selectExpr(
            "batch_id", "row_idx", *PAIR_KEY, f"{chunk_sql} AS chunk"
        ),
        rows=F.count("*"),
        last_chunk=F.expr("nvl(max(chunk), 0)"),
    )
    log.info("looking up %d rows of %s", stats["rows"], exchange.root)

    if stats["last_chunk"]:
        chunks_path = new_scratch_path(spark, "chunks")
        remaining.write.partitionBy("chunk").parquet(chunks_path)
        remaining = spark.read.parquet(chunks_path)

    saved_answers = []
    for index in range(stats["last_chunk"] + 1):
        chunk_records = remaining.filter(f"chunk = {index}").drop("chunk")
        pairs = broadcast_if_small(
            chunk_records.select(*PAIR_KEY).distinct(), stats["rows"]
        )
        answers = materialize(resolve_records(chunk_records, resolver, pairs))
        write_results(
            answers.withColumnRenamed("row_idx", "line_no"),
            exchange.results,
            append=resume or index > 0,
        )
        saved_answers.append(answers)
    return union_all(saved_answers)
