import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

from casebook.llm.packing import WordTokenizer, choose_cuts, pack_documents
from casebook.llm.sharding import NODES_PER_SHARD, assign_shards, walk_ring
from casebook.llm.url_rules import judge_urls
from casebook.llm.winnowing import kept_hashes, winnow, with_next


def test_packed_pieces_give_the_documents_back(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(odd_docs, path, window=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc in odd_docs.collect():
        want = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert [x for _, ids in sorted(pieces[doc.doc_id]) for x in ids] == want
    padding = 0
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else 256 - ends[-1]
    assert padding < 0.1 * sum(r.length for r in rows)
    assert pack_documents(no_docs, path).count() == 0


def test_remembered_words_have_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, tokenizer = Tokenizer.from_file(path), WordTokenizer(path)
    rng = np.random.default_rng(6)
    letters = list("abcXYZ019.,;!?-_'<>|&%$éÉñßŐőŒœİı×÷ªº²½µÿŸǅ´`~\x7f\x00\u0301世界😀٣Ως") + ["'s", "'re", "<|endoftext|>"]
    words = ["".join(rng.choice(letters, rng.integers(1, 9))) for _ in range(20_000)]
    words += [chr(c) + "a" + chr(c) for c in range(33, 0x250)] + ["don't", "l'été", "3,14", "U.S.A.", "naïve-é"]
    assert tokenizer._encode(words) == [x.ids for x in plain.encode_batch(words, add_special_tokens=False)]


def test_cuts_cost_least():
    rng = np.random.default_rng(2)
    for _ in range(30):
        points = np.cumsum(rng.integers(1, 6, 30))
        penalties = rng.integers(0, 4, 30)
        best = {0: 0}
        for p, extra in zip(points.tolist(), penalties.tolist()):
            best[p] = min(best[q] + 10 - (p - q) + extra for q in best if p - 10 <= q < p)
        cuts = choose_cuts(points, penalties, 10)
        cost = sum(10 - (b - a) for a, b in zip([0, *cuts], cuts)) + sum(penalties[np.isin(points, cuts)])
        assert cost == best[cuts[-1]] == min(best[p] for p in best if p > points[-1] - 10)


def test_shards_fill_evenly_and_overflow_moves_on(spark):
    counts = {0: 50, 7: 3, 9: 1}
    spans = walk_ring([(1, 0), (8, 1), (12, 2)], counts, 3)
    assert {c: sum(b - a for x, a, b, *_ in spans if x == c) for c in counts} == counts
    assert [sum(b - a for _, a, b, s, _ in spans if s == shard) for shard in range(3)] == [18, 18, 18]
    assert (7, 0, 3, 1, 0) in spans  # a shard's own keys stay
    rows = [(i % 40 or None, 1, i % 7) for i in range(500)]  # repeated rows and NULL ids
    keys = spark.createDataFrame(rows, "doc_id long, size long, text_crc32 long")
    slots = {}
    for r in assign_shards(keys, 6).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [83, 83, 83, 83, 84, 84]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(keys.where("false"), 6).count() == 0 < NODES_PER_SHARD


def test_longest_rule_wins(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("a.com", "/x/y", "allow"), ("b.a.com", "/", "block"), ("a.com", "", "block"), (None, "/", "block")]
    urls = ["http://A.com/x/yz?q", "s://b.a.com/x/", "http://c.com", "http://aa.com/x", "http://a.com", "nothing", None, "", "x://b.a.com/x/y/z", "http://a.com/x#/y", "http://a.com/x#/y"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, labels string")
    found = {r.page_id: r for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fitting = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fitting, default=(0, None, "allow"))[1:]
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, *want)
    assert judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).where("verdict = 'allow'").count() == len(urls)


def test_many_rules_and_hot_hosts(spark):
    rng = random.Random(1)
    part = lambda: rng.choice("abc")
    path = lambda n: "/" + "".join(rng.choices("xy/", k=rng.randint(0, n)))
    host = lambda: "hot.a" if rng.random() < 0.4 else ".".join(part() for _ in range(rng.randint(1, 4)))
    rules = list({(host(), path(5)): rng.choice(["allow", "block"]) for _ in range(700)}.items())
    rules = [(h, p, v) for (h, p), v in rules]
    urls = [f"s://{host()}{path(8)}" for _ in range(1500)] + ["s://hot.a/xy"] * 900
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    judged = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    found = {r.page_id: (r.rule, r.verdict) for r in judged.collect()}
    for i, url in enumerate(urls):
        name, where = url[4:].split("/", 1)
        fitting = [(len(h + p), h + p, v) for h, p, v in rules if (name == h or name.endswith("." + h)) and f"/{where}".startswith(p)]
        assert found[i] == max(fitting, default=(0, None, "allow"))[1:]


def test_winnowing_keeps_a_hash_of_every_shared_window(spark, odd_docs, no_docs):
    shared = "one two three four five six seven eight nine ten"
    rows = spark.createDataFrame([(f"a b c {shared} d e", f"{shared} x y z w"), ("A", "A"), (None, " ")], "a string, b string")
    kept = rows.select(kept_hashes(winnow(rows.a)).alias("a"), kept_hashes(winnow(rows.b)).alias("b")).collect()
    assert set(kept[0].a) & set(kept[0].b)
    assert kept[1].a == kept[1].b and len(kept[1].a) == 1
    assert kept[2].a == kept[2].b == []
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    order = sorted((d for d in texts if d is not None), reverse=True) + [None]
    found = {r.doc_id: r.next_text for r in with_next(odd_docs.select("doc_id", "text"), ["text"]).collect()}
    assert found == {a: texts[b] for a, b in zip(order, [*order[1:], order[0]])}
    assert with_next(no_docs.select("doc_id", "text"), ["text"]).count() == 0
