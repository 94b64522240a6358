"""Test every query against the sample, edge-case and empty snapshots."""

import html
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from holdercheck.llm import queries, queries_sql
from tests.llm.corpora import make_edge_case_tables, write_snapshot
from tests.support import assert_same_records, run_sql

SQL_BY_QUERY = {
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.close_copy_groups: queries_sql.CLOSE_COPY_GROUPS,
    queries.best_matching_documents: queries_sql.BEST_MATCHING_DOCUMENTS,
    queries.embedding_clusters: queries_sql.EMBEDDING_CLUSTERS,
}
TABLE_BY_QUERY = {
    queries.packed_pieces: "documents",
    queries.predicted_languages: "documents",
    queries.main_texts: "pages",
    queries.url_verdicts: "pages",
    queries.personal_data_spans: "documents",
    queries.document_licenses: "documents",
}


@pytest.fixture(scope="module")
def snapshots(data_dir, tmp_path_factory):
    return {
        "sample": data_dir / "sf0.01",
        "odd": write_snapshot(
            tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, snapshots):
    """Run the selected test cases in a thread pool and yield their futures, keyed by (query, snapshot)."""

    def run_query(query, snapshot):
        return query(spark, str(snapshots[snapshot])).toArrow().to_pylist()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        key: pool.submit(run_query, *key)
        for key in dict.fromkeys((case["query"], case["snapshot"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", list(SQL_BY_QUERY))
def test_query_matches_reference_sql(results, snapshots, query, snapshot):
    assert_same_records(
        results[query, snapshot].result(),
        run_sql(snapshots[snapshot], SQL_BY_QUERY[query]),
    )


@pytest.mark.parametrize("snapshot", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", list(TABLE_BY_QUERY))
def test_query_covers_every_input_row(results, snapshots, query, snapshot):
    input_table = pq.read_table(
        snapshots[snapshot] / f"{TABLE_BY_QUERY[query]}.parquet"
    )
    output_ids = [
        row[input_table.column_names[0]]
        for row in results[query, snapshot].result()
        if not row.get("start")
    ]
    assert sorted(output_ids) == sorted(input_table[0].to_pylist())


@pytest.mark.parametrize(
    ("query", "snapshot"), [(queries.predicted_languages, "sample")]
)
def test_language_prediction_accuracy_on_holdout_set(
    results, snapshots, query, snapshot
):
    documents = pq.read_table(snapshots[snapshot] / "documents.parquet").to_pylist()
    labels = {row["doc_id"]: row["lang"] for row in documents}
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in results[query, snapshot].result()
        if row["held_out"]
    ]
    assert len(is_correct) > len(labels) / 5 and sum(is_correct) >= 0.97 * len(
        is_correct
    )


@pytest.mark.parametrize(("query", "snapshot"), [(queries.packed_pieces, "sample")])
def test_packed_sequences_have_low_padding_ratio(results, query, snapshot):
    chunks = results[query, snapshot].result()
    assert sum(chunk["length"] for chunk in chunks) >= 0.98 * 4096 * len(
        {chunk["sequence_id"] for chunk in chunks}
    )


@pytest.mark.parametrize(("query", "snapshot"), [(queries.main_texts, "sample")])
def test_extracted_main_text_matches_article_content(
    results, snapshots, query, snapshot
):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>",
            page_html.partition("<article>")[2].partition("</article>")[0],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pq.read_table(snapshots[snapshot] / "pages.parquet").to_pylist()
    actual = {row["page_id"]: row["text"] for row in results[query, snapshot].result()}
    assert actual == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }
