"""Compare queries with naive pure-Python reference implementations on sample data plus edge-case rows."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from holdercheck.llm import queries
from holdercheck.llm.html_blocks import parse_blocks
from holdercheck.llm.license_texts import ALL_RIGHTS_RESERVED, iter_license_variants
from holdercheck.llm.urls import SOFT_TERMS, STRICT_TERMS
from tests.llm.corpora import SCHEMAS, make_edge_case_tables, write_snapshot
from tests.support import rows


@pytest.fixture(scope="module")
def tables(data_dir):
    def load_records(name):
        sample = pq.read_table(
            data_dir / "sf0.01" / f"{name}.parquet", columns=SCHEMAS[name].names
        ).to_pylist()
        return [tuple(row.values()) for row in sample] + [
            (key - 10_000, *rest) for key, *rest in make_edge_case_tables()[name]
        ]

    return {name: load_records(name) for name in ("documents", "pages")}


@pytest.fixture(scope="module")
def run(spark, tables, tmp_path_factory):
    snapshot_dir = str(write_snapshot(tmp_path_factory.mktemp("snapshot"), **tables))
    return lambda query, columns: rows(query(spark, snapshot_dir), *columns.split())


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def parse_host_and_path(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    return (match[1].encode().lower().decode(), match[2]) if match else ("", "")


def test_line_deduplication_matches_reference(run, tables):
    first_doc_by_line, expected = {}, []
    for doc_id, text, *_ in sorted(tables["documents"]):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                sha256_hex("\n".join(kept_lines)),
            )
        )
    assert (
        run(queries.deduplicated_lines, "doc_id n_lines n_dropped kept_sha256")
        == expected
    )


def test_quality_verdicts_match_reference(run, tables):
    def normalize_lines(text):
        return [
            tuple(tokens)
            for tokens in map(
                split_words, re.sub("[0-9]+", "0", (text or "").lower()).split("\n")
            )
            if tokens
        ]

    docs_per_host = Counter(source for _, _, _, source, _ in tables["documents"])
    doc_frequency = Counter(
        (source, line_key)
        for _, text, _, source, _ in tables["documents"]
        for line_key in set(normalize_lines(text))
    )
    boilerplate = {
        key
        for key, count in doc_frequency.items()
        if count > 100 or count >= 5 and 100 * count > docs_per_host[key[0]]
    }
    expected = []
    for doc_id, text, _, source, _ in sorted(tables["documents"]):
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        trigram_counts = Counter(zip(words, words[1:], words[2:]))
        starts = [
            i for i in range(len(words)) if trigram_counts[tuple(words[i : i + 3])] > 1
        ]
        n_repeat_words = len(
            {start + offset for start in starts for offset in range(3)}
        )
        n_removed_words = sum(
            len(line_key)
            for line_key in normalize_lines(text)
            if (source, line_key) in boilerplate
        )
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        counts = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
        )
        expected.append(
            (
                doc_id,
                *counts,
                n_repeat_words,
                len(words) >= max(50, 2 * n_repeat_words, 2 * n_removed_words),
            )
        )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words kept"
    assert run(queries.quality_verdicts, columns) == expected


def test_repeated_block_counts_match_reference(run, tables):
    def tokenize(blocks):
        return [
            token for block in blocks for token in (block.path, *block.text.split(" "))
        ]

    def build_ngrams(blocks):
        return list(zip(*(tokenize(blocks)[shift:] for shift in range(8))))

    pages = {
        page_id: (parse_host_and_path(url)[0], tuple(parse_blocks(html or "")))
        for page_id, url, html in tables["pages"]
    }
    page_frequency = Counter(
        (host, ngram)
        for host, blocks in set(pages.values())
        for ngram in set(build_ngrams(blocks))
    )
    expected = []
    for page_id, (host, blocks) in sorted(pages.items()):
        starts = [
            i
            for i, ngram in enumerate(build_ngrams(blocks))
            if page_frequency[host, ngram] > 1
        ]
        covered, end, n_repeated = (
            {start + offset for start in starts for offset in range(8)},
            0,
            0,
        )
        for block in blocks:
            word_positions = range(end + 1, end := end + len(tokenize([block])))
            n_repeated += sum(pos in covered for pos in word_positions) >= 0.8 * len(
                word_positions
            )
        expected.append((page_id, n_repeated))
    assert run(queries.main_texts, "page_id n_repeated") == expected


def test_url_verdicts_match_reference(run, tables):
    expected = []
    for page_id, url, _ in sorted(tables["pages"]):
        host, path = parse_host_and_path(url)
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
        terms = set(re.findall(r"[^\W\d_]+", unquote(url or "").lower()))
        soft_weights = [SOFT_TERMS[term] for term in terms & SOFT_TERMS.keys()]
        term_verdict = (
            "block"
            if terms & set(STRICT_TERMS)
            or len(soft_weights) >= 2
            and sum(soft_weights) >= 2
            else "allow"
        )
        expected.append(
            (
                page_id,
                host,
                path,
                rule and rule.host + rule.path,
                rule.verdict if rule else term_verdict,
            )
        )
    assert run(queries.url_verdicts, "page_id host path rule verdict") == expected


def test_regex_pii_spans_match_reference(run, tables):
    def is_valid_card_number(digits):
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            "[0-9]([ -]?[0-9])+",
            lambda value: is_valid_card_number(re.sub("[ -]", "", value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= sum(map(str.isdigit, value)) <= 15,
        ),
    }
    expected = []
    for doc_id, text, *_ in sorted(tables["documents"]):
        matches = [
            (kind, m)
            for kind, (pattern, is_valid) in detectors.items()
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        serialized_spans = ",".join(
            f"{kind}:{m.start()}:{m.end()}"
            for kind, m in sorted(matches, key=lambda hit: hit[1].start())
        )
        expected.append(
            (
                doc_id,
                *(
                    sum(kind == match_kind for match_kind, _ in matches)
                    for kind in detectors
                ),
                sha256_hex(serialized_spans),
            )
        )
    assert (
        run(
            queries.personal_data_spans,
            "doc_id n_email n_ip n_card n_phone base_sha256",
        )
        == expected
    )


def test_license_detection_matches_reference(run, tables):
    def normalize_notice(line):
        statement = re.sub(
            r"^\W*(©|\(c\)|copyright)\W*(c\W*)?\d{4}.*?(?=all rights reserved|$)",
            "",
            line.lower(),
        )
        return "".join(filter(str.isalnum, statement)).replace("licenc", "licens")

    licenses_by_notice = defaultdict(set)
    expected = []
    for name, notice in iter_license_variants():
        licenses_by_notice[normalize_notice(notice)].add(name)
    for doc_id, text, *_ in sorted(tables["documents"]):
        detected = set().union(
            *(
                licenses_by_notice[normalize_notice(line)]
                for line in (text or "").split("\n")
            )
        )
        expected.append(
            (doc_id, ",".join(sorted(detected - {ALL_RIGHTS_RESERVED} or detected)))
        )
    assert run(queries.document_licenses, "doc_id licenses") == expected
    assert any(names for _, names in expected)
