"""Tests for physical query plans, which determine performance at data volumes far beyond the test data."""

import re

import pytest

from holdercheck.queries import lookups, queue, reports
from tests.support import override_spark_conf


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        large_data_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with override_spark_conf(spark, large_data_conf):
            query(spark, str(data_dir / "sf0.01")).explain()
        return capsys.readouterr().out

    return explain


def test_daily_report_prunes_columns_and_aggregates_before_join(plan_of):
    plan_below_join = plan_of(reports.daily_summary_total).partition("SortMergeJoin")[2]
    assert "partial_count" in plan_below_join
    assert "PushedFilters: [Not(In(status, [pending,processing]))" in plan_below_join
    assert (
        "ReadSchema: struct<response_id:bigint,status:string,updated_at:timestamp_ntz>"
        in plan_below_join
    )


def test_pairs_are_partially_deduplicated_before_shuffle(plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(queue.latest_pending_per_pair),
    )


def test_batch_uses_top_k_instead_of_global_sort(plan_of):
    plan = plan_of(queue.deduplicated_batch)
    assert "TakeOrderedAndProject(limit=2000" in plan
    assert "rangepartitioning" not in plan


def test_html_is_never_shuffled(plan_of):
    assert "html" not in plan_of(lookups.extract_page_answers).partition("Project")[0]
