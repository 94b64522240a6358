from holdercheck.llm.line_dedup import drop_repeated_lines, build_line_bitmaps
from tests.llm.corpora import documents
from tests.support import rows


def test_keeps_duplicate_line_only_in_first_document(spark):
    texts = [
        (5, "Shared header\nown line of five\nshort\nÉÉÉÉÉÉÉÉÉÉ"),
        (2, "shared HEADER\nshared header\nshort\néééééééééé"),
        (7, " \tshared header\r"),
        (8, None),
        (9, ""),
    ]
    assert rows(drop_repeated_lines(documents(spark, texts))) == [
        (2, texts[1][1], 4, 0),
        (5, "own line of five\nshort\nÉÉÉÉÉÉÉÉÉÉ", 4, 1),
        (7, "", 1, 1),
        (8, None, 1, 0),
        (9, "", 1, 0),
    ]


def test_bitmaps_omit_words_with_all_bits_set(spark):
    lines = [f"line number {n}" for n in range(400)]
    docs = documents(
        spark, ["\n".join(lines[n] for n in (0, 63, 64, 321)), "\n".join(lines)]
    )
    (bitmap,) = build_line_bitmaps(docs).collect()
    assert [tuple(run) for run in bitmap.keep] == [(0, 2**63 - 2), (0, ~1), (3, ~2)]
    expected_text = "\n".join(
        line for n, line in enumerate(lines) if n not in (0, 63, 64, 321)
    )
    assert rows(drop_repeated_lines(docs).filter("doc_id = 1")) == [
        (1, expected_text, 400, 4)
    ]


def test_line_shared_by_all_documents_is_kept_once(spark):
    docs = spark.range(3000).selectExpr(
        "2999 - id AS doc_id", "'the same old footer\n' || id AS text"
    )
    assert rows(drop_repeated_lines(docs).filter("n_dropped = 0"), "doc_id") == [(0,)]


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    texts = [
        (None, "first of all lines"),
        (1, "a\nfirst of all lines"),
        (1, "a\nfirst of all lines"),
        (1, "b\nc"),
    ]
    docs = documents(
        spark, texts, keep="kkkk", n_lines="nnnn", text_hash="hhhh", pos="pppp"
    )
    assert rows(
        drop_repeated_lines(docs), "doc_id", "text", "n_lines", "keep", "text_hash"
    ) == [
        (None, "first of all lines", 1, "k", "h"),
        (1, "a", 2, "k", "h"),
        (1, "a", 2, "k", "h"),
        (1, "b\nc", 2, "k", "h"),
    ]
