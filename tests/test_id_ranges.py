from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from casebook.plans import ingest
from casebook.sources.id_ranges import reserve_ids


def test_ranges_reserved_at_the_same_time_are_apart(spark, scratch):
    sizes = [1 + i % 7 for i in range(60)]
    with ThreadPoolExecutor(12) as pool:
        firsts = list(pool.map(lambda n: reserve_ids(spark, f"{scratch}/ids", n, 100), sizes))
    ids = [i for first, n in zip(firsts, sizes) for i in range(first, first + n)]
    assert len(set(ids)) == len(ids) == sum(sizes) and min(ids) > 100
    assert reserve_ids(spark, f"{scratch}/ids", 5, 10**6) == 10**6 + 1


def test_posting_jobs_at_the_same_time_never_share_an_id(spark, sf0001, scratch):
    run = lambda i: ingest.post_cases(spark, sf0001, f"{scratch}/{i}", f"{scratch}/reserved").where("id is not null").select("id").collect()
    with ThreadPoolExecutor(2) as pool:
        found = [{r.id for r in rows} for rows in pool.map(run, range(2))]
    assert found[0] and len(found[0]) == len(found[1]) and not found[0] & found[1]
    alone = ingest.post_cases(spark, sf0001, f"{scratch}/alone").agg(F.min("id")).first()[0]
    assert min(found[0] | found[1]) >= alone
