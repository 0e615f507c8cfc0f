"""Checks on physical plans: column pruning at the scan, no Python
evaluation, and no window that gathers data rows into one partition."""

import pytest

from casebook.plans import feed, ingest, profiles, registry, sessions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    feed.join_cases_ongs,
    feed.assign_feed_pages,
    feed.feed_count_reconciliation,
    registry.case_values_brl,
    registry.audit_case_fields,
    sessions.answer_logons,
    profiles.profile_read_summary,
    ingest.lookup_case_owners,
    ingest.cases_after_deletes,
]


@pytest.mark.parametrize("job", JOBS)
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_count_reads_no_columns(spark, sf0001):
    text = plan_text(feed.count_cases(spark, sf0001))
    assert "ReadSchema: struct<>" in text


def test_scans_are_pruned(spark, sf0001):
    df = registry.case_values_brl(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,value:decimal(8,2)>" in text


def test_numbering_window_is_partitioned(spark, sf0001):
    df = feed.assign_feed_pages(spark, sf0001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # The only unpartitioned window runs over the table of bucket sizes.
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        if "_offset" in line:
            continue
        assert "_bucket" in line


def test_feed_page_fetch_pushes_id_filters(spark, sf0001):
    df = feed.incident_feed_page(spark, sf0001, 3)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(id," in text
    assert "In(ong_id," in text
