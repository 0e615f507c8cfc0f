import re

import numpy as np
import xxhash

from casebook.llm.near_duplicates import _keys, group_near_duplicates, link_fingerprints
from casebook.operators.components import connected_components


def test_fingerprints_within_three_bits_share_a_key():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)
    of_a, of_b = (set(zip(*(x.tolist() for x in _keys(v)))) for v in (a, b))
    assert {row for row, _ in of_a & of_b} == set(range(len(a)))


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_match_all_pairs(odd_docs, no_docs):
    rows = [(r.doc_id, fingerprint(r.text)) for r in odd_docs.collect()]
    want = {d: d for d, _ in rows}
    for _ in rows:  # smallest id over all links, until nothing changes
        for d, f in rows:
            near = [want[e] for e, g in rows if (f ^ g).bit_count() <= 3 and want[e] is not None]
            want[d] = min(near, default=None)
    found = group_near_duplicates(odd_docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {d: (f, want[d]) for d, f in rows}
    assert group_near_duplicates(no_docs).count() == 0


def test_dense_groups_link_without_all_pairs(spark):
    # One large group: every fingerprint is within two bits of many others.
    values = [(1 << i) | (1 << j) for i in range(40) for j in range(i)]
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert connected_components(links).select("component").distinct().count() == 1
    assert connected_components(links).count() == len(values) - 1
