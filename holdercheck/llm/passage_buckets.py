"""Split oversized buckets with additional pigeonhole keys, for documents made up of widely shared text.

Such a document has no rare sketch cell, but combinations of its *passages* are rare. A passage is the set of shingles
that occur in exactly the same documents, identified by the XOR of their text ids. Passages have a global order, rarest
first. As in prefix filtering, a document may skip only as many shingles as the similarity threshold allows, and is
assigned to one bucket per passage in that prefix. Two similar documents therefore share the bucket of their first
common passage and, when that bucket is split recursively, the bucket of their second, and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdercheck.llm.frames import checkpoint_to_parquet, checkpoint_with_metrics
from holdercheck.operators.joins import join_summary, union_all


def _find_shared_passages(shingles: DataFrame) -> DataFrame:
    """Return each text's passages that also occur in another component, plus a common zero-weight sentinel passage.

    ``rest`` is the total weight of a passage and all subsequent ones, and ``later`` is the number of subsequent ones.
    """
    shingle_stats = shingles.groupBy("shingle").agg(
        F.expr("count(*) AS holders"),
        F.expr("bit_xor(text_id) AS passage"),
        F.expr("min(component) < max(component) AS crosses"),
    )
    # Force a sort-merge join: Spark estimates exploded rows at the size of their source and could broadcast them.
    shared_shingles = join_summary(
        shingles, shingle_stats.filter("crosses").hint("merge"), ["shingle"], "inner"
    )
    text_cols = ["text_id", "doc_id", "n_shingles"]
    passages = shared_shingles.groupBy(*text_cols, "holders", "passage").agg(
        F.expr("count(*) AS weight")
    )
    desc_window = Window.partitionBy("text_id").orderBy(
        F.desc("holders"), F.desc("passage")
    )
    ranked = passages.withColumns(
        {
            "rest": F.sum("weight").over(desc_window),
            "later": F.row_number().over(desc_window),
        }
    )
    sentinel_expr = "named_struct('passage', 0L, 'weight', 0L, 'rest', 0L, 'later', 0)"
    entries_expr = f"slice(array(struct(passage, weight, rest, later), {sentinel_expr}), 1, if(later = 1, 2, 1))"
    return ranked.selectExpr(*text_cols, f"inline({entries_expr})")


def _extend_chains(chains: DataFrame, passages: DataFrame) -> DataFrame:
    """Extend each passage chain with every subsequent passage from which the required overlap (``needs``) is reachable."""
    candidates = chains.join(passages.drop("doc_id", "n_shingles"), "text_id").filter(
        "later < unseen AND rest >= needs"
    )
    return candidates.selectExpr(
        "bucket AS parent",
        "xxhash64(bucket, passage) AS bucket",
        "text_id",
        "doc_id",
        "needs - weight AS needs",
        "later AS unseen",
        "least(later, rest - needs + 1) AS branches",
    )


def _evaluate_buckets(chains: DataFrame, parents: DataFrame) -> DataFrame:
    """Count the candidate ``pairs`` in each bucket of two or more chains, and flag the buckets to ``split`` next.

    ``halved`` is true if splitting the parent at least halved its pair count. Every parent appears at least once.
    A split is only attempted if it produces no more rows than the bucket has pairs.
    """
    bucket_stats = chains.groupBy("parent", "bucket").agg(
        F.expr("count(*) / 2 * (count(*) - 1) AS pairs"),
        F.expr("sum(branches) AS branches"),
    )
    pair_totals = bucket_stats.groupBy("parent").agg(F.expr("sum(pairs) AS total"))
    parent_stats = parents.selectExpr("bucket AS parent", "pairs").join(
        pair_totals, "parent", "left"
    )
    parent_stats = parent_stats.selectExpr(
        "parent", "2 * nvl(total, 0) <= pairs AS halved"
    )
    evaluated = parent_stats.join(bucket_stats.filter("pairs > 0"), "parent", "left")
    return evaluated.withColumn(
        "split", F.expr("halved AND branches BETWEEN 1 AND pairs")
    )


def bucket_by_passages(shingles: DataFrame, threshold_percent: int) -> DataFrame:
    """Return ``bucket`` and ``doc_id`` rows such that similar texts from different components share a bucket.

    ``shingles`` has one row per text and ``shingle``, with the text's ``text_id``, ``doc_id``, ``component`` and
    ``n_shingles``, and ``fewest``, the minimum shingle count of any text that it could be similar to. A bucket is split
    recursively as long as that halves its candidate pairs, and is otherwise returned unsplit.
    """
    passages = checkpoint_to_parquet(_find_shared_passages(shingles), "passages")
    texts = shingles.select("text_id", "doc_id", "n_shingles", "fewest").distinct()
    min_overlap_expr = (
        f"greatest(({threshold_percent} * n_shingles + 99) DIV 100, "
        f"({threshold_percent} * (n_shingles + fewest) + {99 + threshold_percent}) DIV {100 + threshold_percent})"
    )
    chains = texts.selectExpr(
        "0L AS bucket",
        "text_id",
        "doc_id",
        f"{min_overlap_expr} AS needs",
        "n_shingles + 1 AS unseen",
    )
    parents, final_buckets = (
        shingles.sparkSession.sql("SELECT 0L AS bucket, double('inf') AS pairs"),
        [],
    )
    while True:
        extended_chains = checkpoint_to_parquet(
            _extend_chains(chains, passages), "passage-chains"
        )
        bucket_stats, n_split = checkpoint_with_metrics(
            _evaluate_buckets(extended_chains, parents),
            "passage-buckets",
            F.count_if("split"),
        )
        unsplit_parents = bucket_stats.filter("NOT halved").selectExpr(
            "parent AS bucket"
        )
        final_buckets += [chains.join(unsplit_parents, "bucket", "left_semi")]
        final_buckets += [
            extended_chains.join(
                bucket_stats.filter("halved AND NOT split"), "bucket", "left_semi"
            )
        ]
        if not n_split:
            return union_all(
                members.select("bucket", "doc_id") for members in final_buckets
            ).distinct()
        parents = bucket_stats.filter("split")
        chains = extended_chains.join(parents, "bucket", "left_semi").drop(
            "parent", "branches"
        )
