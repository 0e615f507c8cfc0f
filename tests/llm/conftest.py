import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ter", "una", "ves", "ori", "dal", "pen", "su"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: copies, shared passages, empty, NULL and long texts,
    a row without an id, and columns whose names the operators use inside."""
    rng = random.Random(3)
    passage, prose = " ".join(words(rng, 60)), lambda n: " ".join(words(rng, n))
    texts = [prose(rng.randint(1, 150)) for _ in range(30)]
    texts += [texts[0], texts[1], texts[2] + " more", f"{prose(30)}\n{passage} {prose(20)}", f"{prose(9)} {passage}", f"{passage}\t{passage}"]
    texts += ["", None, " \n ", "ß ÄÖ 世界 😀", "one", "ha " * 300, prose(20_000)]
    rows = [(i, t, "x", 0.5, 1) for i, t in enumerate(texts)] + [(None, "no id at all", "x", 0.5, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, doc_key double, n int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
