import os

import pytest
from pyspark.sql import functions as F

from casebook.plans import upkeep
from tests.conftest import assert_matches_sql, data_root, duck_for, rows_of

CASES = [
    (upkeep.group_repeat_registrations, upkeep.REGISTRATION_GROUPS_SQL),
    (upkeep.ong_activity, upkeep.ONG_ACTIVITY_SQL),
    (upkeep.migrate_registry, upkeep.MIGRATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_upkeep_jobs_match_sql(spark, folder, query, sql):
    path = os.path.join(data_root(), folder)
    assert_matches_sql(query(spark, path), duck_for(path), sql)


def test_registrations_linked_through_others(spark, scratch):
    # Made-up NGOs: a-b share an email, b-c a phone in two layouts, d nothing.
    rows = [("a", " Ana@X.org", "1"), ("b", "ana@x.org ", "+55 (11) 98765-4321"), ("c", "none", "11987654321"), ("d", "none", "")]
    ongs = spark.createDataFrame(rows, "id string, email string, whatsapp string")
    ongs.select("id", F.lit("n").alias("name"), "email", "whatsapp", F.lit("c").alias("city"), F.lit("SP").alias("uf")).write.parquet(f"{scratch}/ongs.parquet")
    got = rows_of(upkeep.group_repeat_registrations(spark, scratch, f"{scratch}/out"))
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_migration_writes_every_row_once(spark, sf0001, scratch):
    upkeep.migrate_registry(spark, sf0001, scratch)
    for name in ["ongs", "incidents"]:
        accepted = spark.read.parquet(f"{scratch}/{name}.parquet")
        refused = spark.read.parquet(f"{scratch}/quarantine/{name}.parquet")
        assert refused.where("status is null or status = 'accepted'").isEmpty() and not refused.isEmpty()
        stored = spark.read.parquet(f"{sf0001}/{name}.parquet").select(*accepted.columns)
        assert rows_of(accepted.union(refused.select(*accepted.columns))) == rows_of(stored)
    owners = spark.read.parquet(f"{scratch}/ongs.parquet").select(F.col("id").alias("ong_id"))
    assert spark.read.parquet(f"{scratch}/incidents.parquet").join(owners, "ong_id", "left_anti").isEmpty()
    with pytest.raises(ValueError):
        upkeep.migrate_registry(spark, scratch, scratch)
