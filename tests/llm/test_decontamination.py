import random

import numpy as np
import pytest

from casebook.llm.decontamination import Items, align, drop_leaks, find_leaks
from tests.llm.conftest import words


def test_copies_and_edited_copies_are_found(spark, odd_docs, no_docs):
    rng = random.Random(5)
    items = [words(rng, 40) for _ in range(4)]
    edited = [w if i % 6 else "changed" for i, w in enumerate(items[1])]
    half = items[2][:10]
    texts = [words(rng, 50) + items[0] + words(rng, 9), edited, words(rng, 30) + half, [w.upper() + "," for w in items[3]]]
    docs = spark.createDataFrame([(100 + i, " ".join(t), "x", 0.5, 1) for i, t in enumerate(texts)], odd_docs.schema)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "")], "item_id long, text string")
    everything = docs.unionByName(odd_docs)
    found = {(r.doc_id, r.item_id): r.score for r in find_leaks(everything, benchmark).collect()}
    assert set(found) == {(100, 0), (101, 1), (103, 3)}
    assert found[100, 0] == found[103, 3] == 1.0 > found[101, 1]
    left = drop_leaks(everything, benchmark)
    assert left.columns == odd_docs.columns
    assert left.count() == odd_docs.count() + 1
    assert find_leaks(no_docs, benchmark).count() == 0
    assert find_leaks(docs, benchmark.where("false")).count() == 0


@pytest.mark.parametrize("copies", [3, 1000])
def test_copies_of_an_edited_item_do_not_hide_each_other(spark, copies):
    rng = random.Random(6)
    item = words(rng, 36)
    edited = " ".join("changed" if i % 5 == 4 else w for i, w in enumerate(item))
    docs = spark.createDataFrame([(i, f"{' '.join(words(rng, 20))} {edited}") for i in range(copies)] + [(copies, " ".join(words(rng, 60)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(i, 7) for i in range(copies)}
    assert [r.doc_id for r in drop_leaks(docs, benchmark).collect()] == [copies]


def test_no_alignment_exceeds_its_bound():
    rng = np.random.default_rng(4)
    items = Items(list(range(30)), [" ".join(words(random.Random(i), 5 + i)) for i in range(30)])
    for i, own in enumerate(items.words):
        strange = rng.integers(1, 1 << 63, (50, 80), dtype=np.uint64)
        passages = np.where(rng.random((50, 80)) < rng.random((50, 1)), own[(np.arange(80) + rng.integers(0, 2, (50, 80))) % len(own)], strange)
        assert (items.bound(np.full(50, i), passages) >= align(own, passages) - 1e-6).all()
