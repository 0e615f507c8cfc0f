import glob
import json
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from casebook.plans import profiles, registry, sessions
from casebook.plans.profiles import profile_of_ong
from casebook.sources.tables import Registry, write_registry_table
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize(
    "query,sql",
    [
        (registry.case_values_brl, registry.CASE_VALUES_BRL_SQL),
        (registry.find_orphan_cases, registry.ORPHAN_CASES_SQL),
        (registry.audit_ong_fields, registry.ONG_AUDIT_SQL),
        (registry.audit_case_fields, registry.CASE_AUDIT_SQL),
        (sessions.answer_logons, sessions.LOGON_ANSWERS_SQL),
        (profiles.profiles_for_readers, profiles.PROFILES_FOR_READERS_SQL),
        (profiles.profile_read_summary, profiles.PROFILE_READ_SUMMARY_SQL),
    ],
)
def test_registry_jobs_match_sql(spark, sf001, duck001, query, sql):
    assert_matches_sql(query(spark, sf001), duck001, sql)


def test_list_ongs_round_trip(spark, sf001, duck001, scratch):
    out = registry.list_ongs(spark, sf001, scratch)
    assert_matches_sql(out, duck001, registry.ONG_LIST_SQL)
    with open(next(p for p in __import__("glob").glob(f"{scratch}/ongs.json/*.json")), encoding="utf-8") as fh:
        first = json.loads(fh.readline())
    assert list(first) == ["id", "name", "email", "whatsapp", "city", "uf"]


def test_export_profiles(spark, sf001, duck001, scratch):
    counts = profiles.export_profiles_json(spark, sf001, scratch)
    assert_matches_sql(counts, duck001, profiles.OWNER_CASE_COUNTS_SQL)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/profiles/part-*")))
    found, at, decoder = {}, 0, json.JSONDecoder(parse_float=Decimal)
    while at < len(text):
        cases, at = decoder.raw_decode(text, at)
        at += 1  # the line break after the array
        assert cases[0]["ong_id"] not in found
        found[cases[0]["ong_id"]] = [tuple(c.values()) for c in cases]
    stored = {}
    for row in duck001.execute("SELECT id, title, description, value, ong_id FROM incidents ORDER BY id").fetchall():
        stored.setdefault(row[4], []).append(row)
    assert found == stored


def rows_read(df):
    """How many rows the scan of a query without shuffles handed on."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_lookups_skip_most_row_groups(spark, sf001, scratch):
    reg, small = Registry(spark, sf001), {"parquet.block.size": "20000", "parquet.page.size": "2000"}
    old = {key: spark.sparkContext._jsc.hadoopConfiguration().get(key) for key in small}
    for key, value in small.items():
        spark.sparkContext._jsc.hadoopConfiguration().set(key, value)
    try:
        write_registry_table(reg.incidents().coalesce(1), f"{scratch}/incidents.parquet")
        write_registry_table(reg.ongs(), f"{scratch}/ongs.parquet")
    finally:
        for key, value in old.items():
            spark.sparkContext._jsc.hadoopConfiguration().set(key, value) if value else spark.sparkContext._jsc.hadoopConfiguration().unset(key)
    few = reg.incidents().groupBy("ong_id").count().where("count = 2").orderBy("ong_id").first()["ong_id"]
    found = profile_of_ong(spark, scratch, few)
    assert found.count() == 2 and rows_read(found) < 0.3 * reg.incidents().count()
    assert rows_read(Registry(spark, scratch).ongs().where(F.col("id") == few)) < 0.5 * reg.ongs().count()
