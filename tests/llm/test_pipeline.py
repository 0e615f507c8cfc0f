import random

import pytest

from casebook.session import materialize
from corpus_pipeline import STAGES, keep_one_of_each_group, remove_toxic, run
from tests.llm.conftest import words


@pytest.mark.parametrize("labels", [[], [(10_000, 0, 1)], [(i, 0, 1) for i in range(30)]])
def test_documents_stay_when_no_example_speaks_against_them(spark, odd_docs, scratch, labels):
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = remove_toxic(spark, odd_docs, scratch)
    assert left.columns == odd_docs.columns
    assert left.count() == odd_docs.count()


def test_documents_like_toxic_examples_go(spark, scratch):
    rng = random.Random(2)
    # Made-up insults.
    texts = [words(rng, 30) + (["grobnik", "flurp"] if i % 2 else []) for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    spark.createDataFrame([(i, 0, i % 2) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert {r.doc_id for r in remove_toxic(spark, docs, scratch).collect()} == set(range(0, 200, 2))


def test_one_row_of_each_group_stays_whatever_its_id(spark, no_docs):
    rng = random.Random(9)
    a, b, c, d, e = (" ".join(words(rng, 80)) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (None, c), (None, d), (None, d), (None, e), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(left, key=repr) == sorted([(1, a), (2, b), (3, c), (None, d), (None, e), (5, None)], key=repr)
    assert keep_one_of_each_group(spark, no_docs, "").count() == 0


def test_all_stages_keep_other_columns(spark, odd_docs, scratch):
    rng = random.Random(5)
    item = " ".join(words(rng, 30))
    spark.createDataFrame([(10_000, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    # Names that the operators use themselves, and one with a dot.
    names = {"n_words": "7", "kept": "'mine'", "evidence": "array(1)", "_text_hash": "'x'", "a.b": "doc_id", "others": "struct(1 as `c.d`)", "toxicity": "0.1"}
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(900, f"{' '.join(words(rng, 50))} {item}")], "doc_id long, text string"))
    docs = docs.selectExpr("doc_id", *[f"{value} as `{name}`" for name, value in names.items()], "text", "length(text) as n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    want = {r.doc_id: r for r in docs.collect()}
    left = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in STAGES[:-1]:
        left = materialize(stage(spark, left, scratch), "stage")
        assert left.columns == docs.columns
        for r in left.collect():
            old = want[r.doc_id].asDict() | {"text": r.text, "n_chars": r.n_chars}
            assert r.asDict() == old and r.n_chars == (None if r.text is None else len(r.text))
    kept = {r.doc_id for r in left.collect()}
    assert 900 not in kept and {3, 4, 5} <= kept
    packed = run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{scratch}/{name}.parquet").write.parquet(f"{scratch}/empty/{name}.parquet")
    docs.where("false").write.parquet(f"{scratch}/empty/documents.parquet")
    assert run(spark, f"{scratch}/empty").count() == 0
