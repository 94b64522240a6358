"""Classify URLs with allow and block rules, falling back to a weighted term blocklist when no rule matches."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.llm.batches import chunked_text_udf
from holdercheck.llm.frames import (
    ascii_lower,
    checkpoint_with_metrics,
    expand_struct,
    join_and_derive_columns,
)

ALLOW, BLOCK = "allow", "block"

# A single match on one of these terms flags a URL as adult content, gambling, drug spam or piracy.
STRICT_TERMS = (
    "camgirl camgirls casino casinos cialis hentai keygen levitra porn porno sportsbook viagra warez xxx"
).split()

# Terms that also have legitimate uses, mapped to their weights.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult betting erotic escort escorts gambling jackpot nude payday pills sex spam".split(),
        1.5,
    ),
    **dict.fromkeys(
        "ads adserver bet bets bonus cheap crack dating loan loans lottery pharmacy".split(),
        1.0,
    ),
    **dict.fromkeys(
        "poker prize replica roulette slots torrent track tracker webcam win".split(),
        1.0,
    ),
    **dict.fromkeys(
        "buy click discount farm girls hot live offer promo x".split(), 0.5
    ),
    "free": 1.0,
}

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TERMS_TYPE = pa.list_(pa.string())
_HITS_TYPE = pa.struct(
    [
        ("strict_terms", _TERMS_TYPE),
        ("soft_terms", _TERMS_TYPE),
        ("soft_weight", pa.float64()),
    ]
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TermBlocklist:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it has any strict term, or at least ``min_soft_terms`` distinct soft terms with a total weight
    of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = tuple(STRICT_TERMS)
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def _normalize_text(text: str) -> str:
    return re.sub(r"[\W\d_]+", " ", text.lower()).strip()


def _match_terms(urls: DataFrame, blocklist: TermBlocklist) -> Column:
    automaton = ahocorasick.Automaton()
    for term, weight in {**blocklist.soft, **dict.fromkeys(blocklist.strict)}.items():
        automaton.add_word(
            _normalize_text(term), (term, len(_normalize_text(term)), weight)
        )
    automaton.make_automaton()
    automaton_bc = urls.sparkSession.sparkContext.broadcast(automaton)

    def find_terms(url: str) -> tuple[list[str], list[str], float]:
        text = f" {_normalize_text(unquote(url))} "
        strict = set()
        soft = {}
        for end, (term, length, weight) in (
            automaton_bc.value.iter(text) if len(automaton_bc.value) else ()
        ):
            if text[end - length] == text[end + 1] == " ":
                if weight is None:
                    strict.add(term)
                else:
                    soft[term] = weight
        return sorted(strict), sorted(soft), sum(soft.values())

    return_type = (
        "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    )
    return chunked_text_udf(
        lambda chunk: pa.array(map(find_terms, chunk.to_pylist()), _HITS_TYPE),
        return_type,
    )("url")


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    branches = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        branches.append(F.when(is_match, result))
    return F.coalesce(*branches)


def _match_rule_table(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``host`` and ``path`` that has a match.

    Each URL is exploded into its host suffixes and, per suffix, the path prefixes whose length matches a rule for that
    domain. Both joins are equi-joins, which avoids a cross product of a host's URLs and all of its rules.
    """
    rules = (
        rules.select(
            "verdict", F.col("host").alias("domain"), F.col("path").alias("prefix")
        )
        .dropna()
        .distinct()
    )
    rules, max_labels = checkpoint_with_metrics(
        rules, "url-rules", F.max(F.size(F.split("domain", r"\.")))
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    host_paths = urls.select(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    ).distinct()
    domains = F.expr(
        f"transform(sequence(1, {max(max_labels, 1)}), n -> substring_index(host, '.', -n))"
    )
    domain_matches = host_paths.withColumn(
        "domain", F.explode(F.array_distinct(domains))
    ).join(prefix_lengths, "domain")
    prefixes = F.expr(
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    candidates = domain_matches.select(
        "host", "path", "domain", F.explode(prefixes).alias("prefix")
    )
    candidates = candidates.join(rules, ["domain", "prefix"]).withColumn(
        "rule", F.concat("domain", "prefix")
    )
    precedence = F.struct(
        -F.length("rule"), F.col("verdict") != BLOCK, "verdict", "domain", "rule"
    )
    best_matches = candidates.groupBy("host", "path").agg(
        F.min(precedence).alias("best")
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def classify_urls(
    urls: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    blocklist: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the matching ``rule`` (if any) and the ``verdict``.

    The longest matching rule applies, and ties resolve to block. If no rule matches, the blocklist decides: an
    Aho-Corasick automaton searches the percent-decoded URL, and matches with no adjacent letter are returned as
    ``strict_terms`` and ``soft_terms``, along with the total ``soft_weight``. Null and empty URLs are allowed.

    A sequence of rules compiles to a single expression with no shuffle, which suits up to a few hundred rules. Pass
    larger rule sets as a DataFrame with ``verdict``, ``host`` and ``path`` columns. It is joined instead, with the same
    result; rules that contain a null are ignored.
    """
    classified = expand_struct(urls, _match_terms(urls, blocklist))
    classified = classified.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    meets_soft_threshold = (F.size("soft_terms") >= blocklist.min_soft_terms) & (
        F.col("soft_weight") >= blocklist.min_soft_weight
    )
    term_verdict = F.when(
        (F.size("strict_terms") > 0) | meets_soft_threshold, BLOCK
    ).otherwise(ALLOW)
    if isinstance(rules, DataFrame):
        rule_matches = _match_rule_table(urls, rules)
        join_keys = {"host": F.col("host"), "path": F.col("path")}
        classified = join_and_derive_columns(
            classified,
            rule_matches,
            join_keys,
            lambda match: {name: match[name] for name in ("rule", "verdict")},
        )
    else:
        classified = expand_struct(classified, _match_longest_rule(rules))
    return classified.withColumn("verdict", F.coalesce("verdict", term_verdict))
