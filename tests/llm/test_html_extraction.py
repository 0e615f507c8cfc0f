import itertools

import numpy as np
import pytest

from casebook.llm.html_extraction import Chain, extract_text, fit_chain, fit_extractor, leaf_blocks, log_likelihood


def labelled(i: int) -> str:
    """A small made-up page whose main text is marked."""
    story = "".join(f"<p>Sentence {j} of a story, told at some length by its author.</p>" for j in range(1 + i % 5))
    box = ("<article data-main>", "</article>") if i % 2 else ("<div class='post' data-main>", "</div>")
    story += f"<p>Brief {i}</p>" * (i % 4)
    advert = "<div class=advert data-main=no>Buy this now.</div>" if i % 3 == 0 else ""
    menu = "".join(f"<li><a href=/{j}>Item {j}</a></li>" for j in range(i % 7))
    return f"<body><ul id=menu>{menu}</ul>{box[0]}<h1>Title {i}</h1>{advert}{story}{box[1]}<footer>&copy; Site</footer>"


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(spark.createDataFrame([(labelled(i),) for i in range(60)] + [(None,), ("",)], "html string"))


def test_main_text_of_unseen_and_odd_pages(spark, model):
    pages = {
        "<NAV><a href=x>Home</a></NAV><article class='x'><h1>A &amp; B</h1><p>One,\n two&nbsp;<b>three</b>.<br><p>Fo&uuml;r <p>x</article><footer>End": "A & B\n\nOne, two three.\n\nFoür\n\nx",
        "<script>if (a < b) '<p>'</script><style>p{}</style><!-- <p>no</p> --><article><p>Only 1 < 2 &lt;p&gt;, they say.</p></article>": "Only 1 < 2 <p>, they say.",
        "<article><p>Cut off in a ta": "Cut off in a ta",
        "<article><p>Cut off in a tag.</p><p class='": "Cut off in a tag.",
        "": "", None: "", "  <p> </p> ": "",
    }
    rows = [(i, "u", html, "text", 1.5) for i, html in enumerate([*pages, *pages])]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, `a.b` double")
    found = extract_text(table, model).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate([*pages.values()] * 2))
    assert extract_text(table.where("false"), model).count() == 0
    long = "<article>" + "<p>Many words stand here, again and again.</p>" * 30_000
    assert extract_text(spark.createDataFrame([(1, None, long)], "page_id long, url string, html string"), model).first().text.count("\n\n") == 29_999


def test_blocks_follow_the_nesting():
    blocks = leaf_blocks("<div id=outer><ul><li>a<li>b <a href=x>link</a></ul>c<span>d</div></div></p>e<table><tr><td>f<td class='sideBar'>g</table><p>h<div>i</p>j")
    assert [b.text for b in blocks] == ["a", "b link", "cd", "e", "f", "g", "h", "i", "j"]
    assert [b.linked for b in blocks] == [0, 4, 0, 0, 0, 0, 0, 0, 0]
    assert "outer" in blocks[2].around and "outer" not in blocks[3].around
    assert {"side", "bar"} <= blocks[5].around and "side" not in blocks[4].around | blocks[6].around


def test_decoding_and_likelihood_equal_all_labellings():
    rng = np.random.default_rng(3)
    for n in (1, 2, 6):
        scores, steps = rng.normal(size=n), rng.normal(size=(2, 2))
        value = {y: sum(s for s, on in zip(scores, y) if on) + sum(steps[a, b] for a, b in zip(y, y[1:])) for y in itertools.product((0, 1), repeat=n)}
        chain = Chain({str(i): s for i, s in enumerate(scores.tolist())}, steps)
        assert chain.decode([[str(i)] for i in range(n)]) == list(map(bool, max(value, key=value.get)))
        truth = tuple(rng.integers(0, 2, n))
        padded, real, labels = np.zeros((1, 8)), np.arange(8)[None] < n, np.zeros((1, 8), int)
        padded[0, :n], labels[0, :n] = scores, truth
        found, by_score, by_step = log_likelihood(padded, real, labels, steps)
        assert found == pytest.approx(value[truth] - np.logaddexp.reduce(list(value.values())))
        padded[0, 0] += 1e-6
        assert (log_likelihood(padded, real, labels, steps)[0] - found) / 1e-6 == pytest.approx(by_score[0, 0], abs=1e-4)
        padded[0, 0] -= 1e-6
        steps[0, 1] += 1e-6
        assert (log_likelihood(padded, real, labels, steps)[0] - found) / 1e-6 == pytest.approx(by_step[0, 1], abs=1e-4)
    assert fit_chain([]).decode([["any"]]) == [False] and fit_chain([]).decode([]) == []
