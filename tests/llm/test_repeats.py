import re

import pytest

from casebook.llm import repeats
from casebook.llm.substring_dedup import drop_earlier_passages
from casebook.llm.suffix_dedup import ALL_COPIES, LATER_COPIES, drop_repeated_bytes


def in_order(docs):
    return sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0]))


def covered(sequences, window, keep_first):
    """Brute force: tokens covered by a window that occurs (earlier) elsewhere."""
    count, seen, out = {}, set(), []
    for s in sequences:
        for i in range(len(s) - window + 1):
            count[s[i : i + window]] = count.get(s[i : i + window], 0) + 1
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - window + 1):
            if (s[i : i + window] in seen) if keep_first else count[s[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
            seen.add(s[i : i + window])
        out.append(gone)
    return out


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 1])
def test_earlier_word_passages_go(odd_docs, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = in_order(odd_docs)
    texts = [tuple(re.findall(r"[^\x20\x09-\x0D]+", t)) for _, t in rows]
    want = {d: (len(t), sum(gone), " ".join(w for w, g in zip(t, gone) if not g)) for (d, _), t, gone in zip(rows, texts, covered(texts, 20, True))}
    found = drop_earlier_passages(odd_docs)
    assert found.columns[: len(odd_docs.columns) - 1] == ["doc_id", "text", "label", "doc_key"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == want
    assert sum(n for _, n, _ in want.values()) > 300


@pytest.mark.parametrize("rule", [ALL_COPIES, LATER_COPIES])
@pytest.mark.parametrize("crowded", [repeats.CROWDED, 1])
def test_repeated_bytes_go(odd_docs, monkeypatch, crowded, rule):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = in_order(odd_docs)
    texts = [t.encode() for _, t in rows]
    want = {d: bytes(b for b, g in zip(t, gone) if not g) for (d, _), t, gone in zip(rows, texts, covered(texts, 200, rule.keep_first))}
    assert {r.doc_id: bytes(r.kept) for r in drop_repeated_bytes(odd_docs, rule).collect()} == want


def test_repeated_rows_and_empty_tables(odd_docs, no_docs):
    twice = odd_docs.where("doc_id < 3").unionByName(odd_docs.where("doc_id < 3"))
    assert [r.n_removed for r in drop_earlier_passages(twice).collect()] == [0] * 6
    assert drop_earlier_passages(no_docs).count() == drop_repeated_bytes(no_docs).count() == 0
