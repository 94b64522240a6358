import pytest

import corpus_pipeline
from holdercheck.llm.frames import checkpoint_to_parquet
from tests.llm.corpora import prose, table, get_tokenizer_dir, write_snapshot
from tests.support import rows

FOOTER = "thanks for reading this page"
QUESTION = prose(20, "question")


@pytest.fixture(autouse=True)
def needs_tokenizer():
    get_tokenizer_dir()


@pytest.fixture
def snapshot(tmp_path):
    texts = [
        f"{prose(200, 0)}\n{FOOTER}",
        f"{prose(200, 1)}\n{FOOTER}",
        None,
        "12 34 !!",
        f"{prose(200, 0)}\n{FOOTER}",
        f"{prose(200, 1)} and a little more",
        f"{prose(100, 2)} {QUESTION}",
        f"{prose(5000, 3)} {QUESTION}",
    ]
    docs = [
        (doc_id, text, "xx" if doc_id % 2 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    return str(
        write_snapshot(tmp_path, documents=[*docs, docs[0]], benchmark=[(1, QUESTION)])
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, snapshot):
    docs = spark.read.parquet(f"{snapshot}/documents.parquet")
    docs = docs.selectExpr("*", "'mine' AS score", "'too' AS contaminated")
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = checkpoint_to_parquet(stage(spark, docs, snapshot), name)
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs, "doc_id")]
    assert doc_ids_by_stage == {
        "language_id": [0, 0, 1, 4, 5, 6, 7],
        "line_dedup": [0, 0, 1, 5, 6, 7],
        "near_duplicates": [0, 0, 1, 6, 7],
        "decontamination": [0, 0, 1, 7],
    }
    text = prose(200, 1)
    assert rows(docs.filter("doc_id = 1")) == [
        (1, text, "xx", None, len(text), "mine", "too")
    ]
    assert rows(packing_stage(spark, docs, snapshot).filter("start = 0"), "doc_id") == [
        (0,),
        (0,),
        (1,),
        (7,),
    ]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [3, 3, 4, 5]),
        ("line_dedup", [3, 3, 5]),
        ("near_duplicates", [1, 2, 3, 3, 5]),
        ("decontamination", [1, 2, 3, 3, 4]),
        ("packing", [1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_in_isolation_handles_nulls_ties_duplicate_rows_and_very_long_texts(
    spark, snapshot, stage, kept
):
    long_text = " ".join([prose(2000, "long")] * 100)
    records = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, long_text),
        (5, f"{prose(380, 5)} {QUESTION}"),
    ]
    docs = table(
        spark, "documents", [(*record, "xx", None, None) for record in records]
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, snapshot)
    assert [
        doc_id
        for (doc_id,) in rows(
            result_df.filter("start = 0" if stage == "packing" else "true"), "doc_id"
        )
    ] == kept


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, str(write_snapshot(tmp_path))).isEmpty()
