import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from casebook.llm.resampling import draw_highest, extended_crc32, resample

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features(text, run: int) -> list[int]:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = (" ".join(words[i : i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1))
    return [zlib.crc32(g.encode()) % 10000 for g in grams], len(words)


def plainly(docs: list, target: list, run: int, percent: int) -> list[tuple]:
    corpus, wanted = (Counter(b for t in texts for b in features(t, run)[0]) for texts in ([t for _, t in docs], target))
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        found, n_words = features(text, run)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return [(*r, ranks.get(id(r))) for r in rows]


@pytest.mark.parametrize("run", [1, 3])
def test_draw_equals_the_plain_version(spark, odd_docs, run):
    docs = odd_docs.select("doc_id", "text")
    texts = [tuple(r) for r in docs.collect()]
    target = [texts[3][1], None, "", texts[5][1].upper(), "a9 " * 30]
    made = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, run=run)
    assert sorted(map(tuple, made.collect()), key=repr) == sorted(plainly(texts, target, run, 40), key=repr)


def test_ranks_are_exact_however_many_rows_share_a_key(spark):
    fields = "doc_id long, n_words long, n_features long, weight long, score long"
    rows = [(i % 977 if i % 3 else 5, 19 + i % 40, 1, 0, 7 if i % 3 == 0 else i * i % 1013) for i in range(6000)]
    rows += [(None, 50, 1, 0, 1012)]
    scored = spark.createDataFrame(rows, fields).repartition(7)
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    for percent, segments in ((30, 9), (100, 3), (0, 4)):
        found = draw_highest(scored, percent, segments).collect()
        assert len(found) == len(rows)
        drawn = sorted((r.rank, r.score, r.doc_id) for r in found if r.rank)
        assert drawn == [(i + 1, r[4], r[0]) for i, r in enumerate(able[: len(able) * percent // 100])]


def test_empty_corpus_and_target(spark, odd_docs, no_docs):
    assert resample(no_docs, odd_docs).count() == 0
    assert resample(odd_docs, no_docs).where("rank is not null").count() == resample(odd_docs, odd_docs).where("n_words >= 20").count() // 10


def test_checksums_go_on_from_span_to_span():
    data = np.frombuffer(bytes(range(256)) * 2, np.uint8)
    starts, ends = np.array([0, 5, 9, 0, 7]), np.array([3, 5, 300, 48, 56])
    once = extended_crc32(np.zeros(5, np.uint32), data, starts, ends)
    twice = extended_crc32(once, data, starts, ends)
    spans = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    assert once.tolist() == [zlib.crc32(s) for s in spans] and twice.tolist() == [zlib.crc32(s + s) for s in spans]
