from holdercheck.llm.licenses import scan_licenses
from holdercheck.llm.line_dedup import drop_repeated_lines
from holdercheck.llm.quality import (
    QualityThresholds,
    evaluate_quality,
    add_text_statistics,
)
from tests.llm.corpora import documents
from tests.support import rows

LIMITS = QualityThresholds(min_words=4, min_line_documents=3)


def test_computes_text_statistics(spark):
    texts = [
        None,
        "a b c",
        "a a a a",
        "a b c x a b c y",
        "é# <b>\n \né# <b>\n \nÉ# <b>",
    ]
    assert rows(add_text_statistics(documents(spark, texts)).drop("text")) == [
        (0, 0, 0, 0, 0, 0),
        (1, 3, 3, 0, 0, 0),
        (2, 4, 4, 0, 0, 4),
        (3, 8, 8, 0, 0, 6),
        (4, 6, 15, 9, 1, 0),
    ]


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    texts = [
        "Page 1 of 20\nalpha beta gamma delta",
        "one two three four five\npage  2 OF 20",
        "Page 3 of 9\nalmost nothing",
        "Page 4 of 20\non another host",
    ]
    docs = documents(
        spark,
        texts,
        source=[None, None, None, "b"],
        kept="xxxx",
        words="wwww",
        host="hhhh",
    )
    assert rows(
        evaluate_quality(docs, limits=LIMITS),
        "doc_id",
        "text",
        "n_removed_words",
        "kept",
        "words",
        "host",
    ) == [
        (0, "alpha beta gamma delta", 4, True, "w", "h"),
        (1, "one two three four five", 4, True, "w", "h"),
        (2, "almost nothing", 4, False, "w", "h"),
        (3, texts[3], 0, True, "w", "h"),
    ]


def test_line_frequency_counts_distinct_documents(spark):
    docs = documents(spark, [(1, "a b\nc\na b\nd\na b")] * 3, source="aaa")
    assert (
        rows(evaluate_quality(docs, limits=LIMITS), "n_removed_lines", "kept")
        == [(0, True)] * 3
    )


def test_native_operators_use_no_python_udfs(spark):
    docs = documents(spark, ["some text"], source="a")
    for operator in (evaluate_quality, drop_repeated_lines, scan_licenses):
        plan = operator(docs)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "InArrow" not in plan
