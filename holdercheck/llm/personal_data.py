"""Detect and mask personal data (PII), using regexes for structured values and a skip-chain CRF for the rest."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Sequence
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.llm.batches import chunked_text_udf
from holdercheck.llm.mention_examples import generate_synthetic_examples
from holdercheck.llm.skip_chain import Span, Tagger, fit_tagger, tag

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_ip_address(match: re.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to a prefilter regex, the full pattern, and a validator for its matches.
# The first two patterns never retry inside a run of characters that failed to match, which would take quadratic time.
PATTERNS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda match: match[1],
    ),
    "ip": (
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
    ),
    "card": ("[0-9](?:[ -]?[0-9]){13}", r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


@cache
def train_default_tagger() -> Tagger:
    """Train a tagger for names, addresses, birth dates and secrets on synthetic examples. Takes a few seconds."""
    return fit_tagger(generate_synthetic_examples())


def _find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    spans = [[] for _ in texts]
    candidate_indices = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]"))
    for kind, (prefilter, pattern, is_valid) in PATTERNS.items():
        for index in candidate_indices.filter(
            pc.match_substring_regex(texts.take(candidate_indices), prefilter)
        ).to_pylist():
            matches = re.finditer(pattern, texts[index].as_py())
            spans[index] += [
                (kind, *match.span()) for match in matches if is_valid(match)
            ]
    return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]


def _merge_tagged_spans(
    pattern_spans: Sequence[Span], tagged_spans: Sequence[Span]
) -> list[Span]:
    """Merge the regex spans with the tagged spans that overlap none of them."""
    starts = [span[1] for span in pattern_spans]
    max_ends = list(accumulate((span[2] for span in pattern_spans), max, initial=0))
    non_overlapping = [
        span
        for span in tagged_spans
        if max_ends[bisect_left(starts, span[2])] <= span[1]
    ]
    return sorted([*pattern_spans, *non_overlapping], key=lambda span: span[1])


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` of each finding, in code points.

    Each kind in ``PATTERNS`` is matched left to right without overlaps, and matches that fail validation are
    dropped. Tagger spans are added where they overlap no regex span. Spans are sorted by start, then by their order
    in ``PATTERNS``. Null and empty texts have no spans, and duplicate rows get identical spans. Texts of any length
    are tagged whole, including skip edges, using about 15 bytes of memory per character of prose. Requires no shuffle.
    """
    tagger = tagger or train_default_tagger()

    def find_spans(texts: pa.Array) -> pa.Array:
        spans = _find_pattern_spans(texts)
        for index, tagged_spans in tag(texts, tagger).items():
            spans[index] = _merge_tagged_spans(spans[index], tagged_spans)
        return pa.array(spans, _SPANS_TYPE)

    return docs.withColumn(
        "spans",
        chunked_text_udf(
            find_spans, "array<struct<kind: string, start: bigint, end: bigint>>"
        )("text"),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder such as ``[EMAIL]``. Overlapping spans share one placeholder."""

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(
            text, (acc["end"] + 1).cast("int"), (span["start"] - acc["end"]).cast("int")
        )
        segment = F.when(
            span["start"] >= acc["end"],
            F.concat(preceding_text, F.lit("["), F.upper(span["kind"]), F.lit("]")),
        )
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            F.concat_ws("", acc["text"], segment).alias("text"), end.alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, (acc["end"] + 1).cast("int")))

    return F.aggregate(
        spans,
        F.expr("named_struct('text', '', 'end', 0L)"),
        mask_span,
        append_remainder,
    )
