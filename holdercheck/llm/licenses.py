"""Detect licenses by the digest of their canonicalized text, using only native Spark expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.llm.frames import (
    document_key_columns,
    evaluate_once,
    alias_columns,
    checkpoint_with_count,
    text_or_empty,
    join_and_derive_columns,
)
from holdercheck.llm.license_digests import FULL_TEXT_DIGESTS
from holdercheck.llm.license_texts import ALL_RIGHTS_RESERVED, iter_license_variants
from holdercheck.operators.joins import broadcast_if_small, union_all

_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"

# Matches a copyright notice. Requiring a symbol or year excludes wrapped clauses that happen to start with "copyright".
_COPYRIGHT_MARKER_PATTERN = (
    r"(?:©|\(c\)\s*\d{4}|copyright\s*(?:©|\(c\)|\d{4}|[\[<](?:year|yyyy)))"
)
_COPYRIGHT_LINE_PATTERN = (
    rf"{_NON_ALPHANUMERIC_PATTERN}*?{_COPYRIGHT_MARKER_PATTERN}.*?"
)
_RIGHTS_RESERVED_LOOKAHEAD = r"(?=all rights reserved|\z)"
_LIST_MARKER_PATTERN = (
    rf"{_NON_ALPHANUMERIC_PATTERN}*+(?:\d{{1,2}}|[a-z])[.)]\s+(?=\p{{L}})"
)
_WRAPPED_COPYRIGHT_PATTERN = rf"(?dim)^([^\p{{L}}\p{{N}}\n]*?{_COPYRIGHT_MARKER_PATTERN}.{{0,200}}+)\n(?=.{{0,100}}?reserved)"
_COPYRIGHT_HEADER_PATTERN = rf"(?d)\A(?:(?>{_COPYRIGHT_LINE_PATTERN}|{_NON_ALPHANUMERIC_PATTERN}*+all rights reserved).*+)++"

# Clause numbers and copyright holder names in short licenses, matched after lowercasing and stripping punctuation.
_VARIABLE_TEXT_REPLACEMENTS = {
    "[1-4](?=redistributions|neitherthename|thenames?of)": "",
    "(?:neither)?thenames?of.{1,160}?may(?:not)?beusedtoendorse": "nonamemaybeusedtoendorse",
    "isprovidedby.{1,120}?asisand": "isprovidedasisand",
    "asisand.{1,80}?disclaims?allwarranties": "asisanddisclaimsallwarranties",
    "innoeventshall.{1,120}?beliable": "innoeventshallanybeliable",
}

# Phrases that grant rights. If one is present, "all rights reserved" is just part of the copyright notice.
_GRANT_PATTERN = "herebygrant|(?:is|are)permitted|licen[cs]edunder"

# Spelling variants that are equivalent in a license, matched after lowercasing and stripping punctuation.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}


def _canonicalize_lines() -> Column:
    """Split ``text`` into lowercase alphanumeric lines, stripping copyright notices and list markers."""

    def normalize_line(line: Column) -> Column:
        stripped = F.regexp_replace(
            F.lower(line),
            rf"(?s)\A(?:{_COPYRIGHT_LINE_PATTERN}{_RIGHTS_RESERVED_LOOKAHEAD}|{_LIST_MARKER_PATTERN})",
            "",
        )
        return F.regexp_replace(
            F.replace(stripped, F.lit(" "), F.lit("")), r"[^\p{L}\p{N}&]+", ""
        )

    text = text_or_empty()
    contains_reserved = text.contains("eserved") | text.contains("ESERVED")
    unwrapped = F.when(
        contains_reserved, F.regexp_replace(text, _WRAPPED_COPYRIGHT_PATTERN, "$1 ")
    ).otherwise(text)
    return F.array_remove(F.transform(F.split(unwrapped, "\n"), normalize_line), "")


def _drop_redundant_rights_reserved(values: Column, rights_reserved: str) -> Column:
    """Drop "all rights reserved" from multi-element arrays: next to a license, it is just part of the copyright notice."""
    return F.when(
        F.size(values) > 1, F.array_remove(values, rights_reserved)
    ).otherwise(values)


def _canonicalize_full_text(lines: Column) -> Column:
    """Concatenate the canonical lines and replace copyright holder names with fixed text."""

    def replace_variable_text(text: Column) -> Column:
        replaced = text
        for pattern, replacement in _VARIABLE_TEXT_REPLACEMENTS.items():
            replaced = F.regexp_replace(replaced, pattern, replacement)
        return F.when(text.contains("innoeventshall"), replaced).otherwise(text)

    return evaluate_once(
        F.array_join(_drop_redundant_rights_reserved(lines, "allrightsreserved"), ""),
        replace_variable_text,
    )


def _canonicalize_verbatim_text() -> Column:
    """Return all letters and digits after the copyright header. The result is independent of line wrapping.

    Long licenses contain list markers and copyright notices mid-text, which can only be identified from line breaks.
    """
    body = F.regexp_replace(F.lower(text_or_empty()), _COPYRIGHT_HEADER_PATTERN, "")
    return F.regexp_replace(
        F.replace(body, F.lit(" "), F.lit("")), r"[^\p{L}\p{N}&]+", ""
    )


def _compute_digest(canonical: Column) -> Column:
    normalized, has_variant = canonical, F.lit(False)
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(spelling))
        has_variant |= canonical.contains(variant)
    return F.sha2(F.when(has_variant, normalized).otherwise(canonical), 256)


def _create_license_df(
    spark: SparkSession, entries: Iterable[tuple[str, str]], column: str
) -> DataFrame:
    entries_json = json.dumps(
        [{"license": license_id, column: value} for license_id, value in entries]
    )
    schema = f"array<struct<license: string, {column}: string>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(entries_json), schema)))


def compute_license_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct ``license`` and ``digest`` pairs for both canonical forms of each ``text``.

    Rows with a null ``text`` fall back to their precomputed ``digest``.
    """
    canonical_forms = F.array_remove(
        F.array(
            evaluate_once(_canonicalize_lines(), _canonicalize_full_text),
            _canonicalize_verbatim_text(),
        ),
        "",
    )
    precomputed_digests = (
        F.array("digest") if "digest" in catalogue.columns else F.array()
    )
    digests = F.when(F.isnull("text"), precomputed_digests).otherwise(
        F.transform(canonical_forms, _compute_digest)
    )
    return (
        catalogue.select("license", F.explode(digests).alias("digest"))
        .dropna(subset="digest")
        .distinct()
    )


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue. Each row has a ``license`` and either its ``text`` or, for long licenses, a ``digest``.

    To extend the catalogue, union it by name with your own.
    """
    digests = (
        (license_id, digest)
        for license_id, license_digests in FULL_TEXT_DIGESTS.items()
        for digest in license_digests
    )
    return union_all(
        [
            _create_license_df(spark, iter_license_variants(), "text"),
            _create_license_df(spark, digests, "digest"),
        ]
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Add ``text_license``, the full-text license match, and ``licenses``, the sorted full-text and line matches.

    A line matches only if the entire line equals a catalogue entry. Matching ignores case, whitespace, punctuation,
    list markers, copyright notices, holder names and equivalent spellings; any other difference prevents a match.
    "All rights reserved" is reported only if the text grants no rights.

    If several licenses share the same text, ``text_license`` is the first by name. Null and empty texts match nothing,
    long texts are never truncated, and duplicate rows get the same result.
    """
    catalogue = (
        load_builtin_licenses(docs.sparkSession) if catalogue is None else catalogue
    )
    digests_df, digest_count = checkpoint_with_count(
        compute_license_digests(catalogue), "license-digests"
    )

    def build_candidates(lines: Column) -> Column:
        """Return the two canonical forms of the full text, followed by its individual lines."""
        is_reserved_with_grant = F.array_contains(
            lines, "allrightsreserved"
        ) & F.array_join(lines, "").rlike(_GRANT_PATTERN)
        candidate_lines = F.when(
            is_reserved_with_grant, F.array_remove(lines, "allrightsreserved")
        ).otherwise(lines)
        return F.concat(
            F.array(_canonicalize_full_text(lines), _canonicalize_verbatim_text()),
            candidate_lines,
        )

    key_columns = document_key_columns()
    candidates = F.posexplode(
        evaluate_once(_canonicalize_lines(), build_candidates)
    ).alias("part", "wording")
    candidates = docs.select(*alias_columns(key_columns), "text").select(
        *key_columns, candidates
    )
    matches_df = candidates.withColumn(
        "digest", _compute_digest(F.col("wording"))
    ).join(broadcast_if_small(digests_df, digest_count), "digest")
    doc_licenses_df = matches_df.groupBy(*key_columns).agg(
        F.min(F.when(F.col("part") < 2, F.col("license"))).alias("text_license"),
        _drop_redundant_rights_reserved(
            F.sort_array(F.collect_set("license")), ALL_RIGHTS_RESERVED
        ).alias("licenses"),
    )
    return join_and_derive_columns(
        docs,
        doc_licenses_df,
        key_columns,
        lambda matched: {
            "text_license": matched["text_license"],
            "licenses": F.coalesce(matched["licenses"], F.array()),
        },
    )
