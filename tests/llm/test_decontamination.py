import random
import re

import pytest

from holdercheck.llm.decontamination import find_contamination
from tests.llm.corpora import documents, prose, table, words
from tests.support import rows

BENCHMARK_ITEM = words(20, "item")


def test_span_offsets_refer_to_original_text(spark):
    quote = " -- ".join(BENCHMARK_ITEM[2:17]).upper()
    docs = documents(
        spark,
        [f"😀 née: «x» {quote}! The end.", " ".join(BENCHMARK_ITEM[:12]), None],
        items="xxx",
        n_hit="yyy",
    )
    result = (
        find_contamination(
            docs, table(spark, "benchmark", [(7, " ".join(BENCHMARK_ITEM))])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [result[0].text[span.start : span.end] for span in result[0].hit_spans] == [
        quote
    ]
    assert [
        (row.n_words, row.n_hit, row["items"], row.contaminated) for row in result
    ] == [
        (20, 15, ["7"], True),
        (12, 0, [], False),
        (0, 0, [], False),
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = documents(
        spark,
        [f"{prose(count, 1)} {' '.join(BENCHMARK_ITEM[:13])}" for count in (247, 248)],
    )
    result = find_contamination(
        docs, table(spark, "benchmark", [(7, " ".join(BENCHMARK_ITEM))])
    )
    assert rows(result, "n_words", "contaminated") == [(260, True), (261, False)]


def test_chunked_benchmark_matches_unchunked(spark):
    questions = [" ".join(BENCHMARK_ITEM[start : start + 14]) for start in range(6)]
    benchmark = documents(
        spark, questions, answer=[None] * 5 + ["forty two"]
    ).withColumnRenamed("doc_id", "item_id")
    text = f"{' '.join(BENCHMARK_ITEM)} is Forty-two"
    docs = documents(spark, [(1, text), (1, text), (None, "forty two"), (2, "clean")])
    unchunked, chunked = (
        rows(
            find_contamination(
                docs, benchmark, ["text", "answer"], automaton_words=size
            )
        )
        for size in (1000, 30)
    )
    assert unchunked == chunked
    counts = [
        (doc_id, len(spans), len(items), n_hit)
        for doc_id, _, _, spans, items, n_hit, _ in unchunked
    ]
    assert counts == [(None, 1, 1, 2), *[(1, 2, 6, 21)] * 2, (2, 0, 0, 0)]


@pytest.mark.parametrize("window", [1, 4, 13])
def test_hits_match_brute_force_search(spark, window):
    rng = random.Random(window)
    items = [
        rng.choices(words(4 if n % 2 else 200, 0), k=rng.randint(3, 40))
        for n in range(60)
    ]

    def sample_excerpt():
        item = rng.choice(items)
        return " ".join(item[rng.randrange(len(item)) // 2 :][: rng.randint(1, 20)])

    def brute_force_hits(text):
        tokens = re.findall("[a-z]+", text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item in enumerate(items):
            length = min(window, len(item))
            ngrams = {
                tuple(item[start : start + length])
                for start in range(len(item) - length + 1)
            }
            for start in range(len(tokens)):
                if tuple(tokens[start : start + length]) in ngrams:
                    hit_positions.update(range(start, start + length))
                    matched_ids.add(str(item_id))
        return len(tokens), len(hit_positions), sorted(matched_ids)

    fragments = [
        " ".join(fragment) for item in items for fragment in (item[:9], item[9:])
    ]
    texts = [
        *(", ".join(sample_excerpt() for _ in range(n % 5)) for n in range(150)),
        *fragments,
    ]
    benchmark = table(spark, "benchmark", list(enumerate(map(" ".join, items))))
    result = find_contamination(
        documents(spark, texts).coalesce(1), benchmark, window=window
    )
    expected = [(doc_id, *brute_force_hits(text)) for doc_id, text in enumerate(texts)]
    assert rows(result, "doc_id", "n_words", "n_hit", "items") == expected


def test_two_million_word_benchmark_uses_one_automaton_and_scans_long_text_once(spark):
    item_expr = "array_join(transform(sequence(1, 100), place -> hex(pmod(xxhash64(id, place), 50000))), ' ')"
    benchmark = spark.range(20_000).selectExpr("id AS item_id", f"{item_expr} AS text")
    quote = " ".join(benchmark.filter("item_id = 19999").first().text.split()[50:64])
    result = find_contamination(
        documents(spark, ["lorem ipsum " * 500_000 + quote]), benchmark
    )
    assert result._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert rows(result, "n_words", "n_hit", "items") == [(1_000_014, 14, ["19999"])]
