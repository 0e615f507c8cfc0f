"""Every job with a DuckDB statement, over the small tables with nulls,
repeated log rows and repeated keys."""

import os

import pytest

from casebook.plans import feed, ingest, profiles, registry, sessions
from tests.conftest import assert_matches_sql, data_root, duck_for

CASES = [
    (feed.incident_feed_page, feed.FEED_PAGE_ONE_SQL),
    (feed.answer_feed_reads, feed.FEED_READS_SQL),
    (feed.assign_feed_pages, feed.FEED_PAGES_SQL),
    (feed.feed_count_reconciliation, feed.FEED_RECONCILIATION_SQL),
    (registry.audit_ong_fields, registry.ONG_AUDIT_SQL),
    (registry.find_orphan_cases, registry.ORPHAN_CASES_SQL),
    (sessions.answer_logons, sessions.LOGON_ANSWERS_SQL),
    (profiles.profile_read_summary, profiles.PROFILE_READ_SUMMARY_SQL),
    (profiles.profiles_for_readers, profiles.PROFILES_FOR_READERS_SQL),
    (ingest.post_cases, ingest.POST_CASES_SQL),
    (ingest.delete_cases, ingest.DELETE_RECEIPTS_SQL),
    (ingest.apply_request_log, ingest.APPLY_REQUEST_LOG_SQL),
]


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(data_root(), "odd")
    return folder, duck_for(folder)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables_match_sql(spark, odd, query, sql):
    folder, con = odd
    assert_matches_sql(query(spark, folder), con, sql)
