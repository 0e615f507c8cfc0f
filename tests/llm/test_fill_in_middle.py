import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from casebook.llm.fill_in_middle import MAX_CHUNK, ChunkCounts, UnitIndex, chunk_edges, fill_in_middle, restored_text


def plainly(doc_id, text: str) -> tuple:
    """The example of one document, unit by unit."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_plain_version(spark, odd_docs, no_docs):
    rng = random.Random(8)
    made = ["<P> inside", "a<S>", "<", "x<M", "P>S>M>", "\n\n", "é" * 5000, "a" * 30_000, "😀a1" * 700, "Z"]
    made += ["".join(rng.choices("ab1 é<\n世", k=rng.randint(1, 3000))) for _ in range(60)]
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(made)] + [(1000, "again"), (None, "no id")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    rows = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    key = lambda row: repr(row)
    assert sorted((tuple(r)[:-1] for r in rows), key=key) == sorted(((d, *plainly(d, t or "")) for d, t in docs.collect()), key=key)
    assert sorted(r.restored for r in rows) == sorted(t or "" for _, t in docs.collect())
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_docs).count() == 0
    assert fill_in_middle(odd_docs).columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]


def test_shared_passages_give_the_same_chunks():
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh 123é", k=20_000)).encode()
    texts = [b"one start " + passage, passage, b"x" * 3 * MAX_CHUNK + passage + b" and an end"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    edges = chunk_edges(data, offsets)
    assert np.diff(edges).max() <= MAX_CHUNK and set(offsets) <= set(edges)
    chunks = [{data[a:b].tobytes() for a, b in zip(edges, edges[1:]) if low <= a < high} for low, high in zip(offsets, offsets[1:])]
    assert len(chunks[0] & chunks[1] & chunks[2]) >= 0.8 * len(chunks[1]) > 10


def test_counts_do_not_depend_on_what_is_remembered():
    texts = ["wordé" * 400, "wordé" * 400, "", "1a" * 999]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    for limit in (1, 1 << 20):
        assert UnitIndex(data, offsets, ChunkCounts(limit)).n.tolist() == [800, 800, 0, 1998]
