import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.llm.labelled import held_out
from casebook.llm.quality import fit_quality, score_quality
from casebook.llm.toxicity import BlockMaxIndex, fit_toxicity, score_toxicity
from tests.llm.conftest import words


def corpus(spark, marked):
    """Made-up labelled texts; ``marked`` changes the words of label 1."""
    rng = random.Random(8)
    rows = [(i, " ".join(marked(rng, words(rng, 40)) if i % 3 == 0 else words(rng, 40)), int(i % 3 == 0)) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return df.select("doc_id", "text"), df.select("doc_id", "label")


def accuracy(scored, labels, column):
    unseen = scored.where(held_out(F.col("doc_id"))).join(labels, "doc_id")
    return unseen.select(F.avg(((F.col(column) >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]


def insult(rng, text):  # made-up insults
    return text[:20] + rng.sample(["grobnik", "flurp", "zonkhead", "dweezle"], 2) + text[20:]


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    docs, labels = corpus(spark, insult)
    model = fit_toxicity(docs, labels, "label")
    assert accuracy(score_toxicity(docs, model), labels, "toxicity") > 0.95
    odd = score_toxicity(odd_docs, model)
    assert odd.columns == [*odd_docs.columns, "toxicity", "evidence"]
    assert odd.where("toxicity between 0 and 1").count() == odd_docs.count()
    assert score_toxicity(no_docs, model).count() == 0
    untaught = fit_toxicity(no_docs, labels.where("false"), "label")
    assert score_toxicity(odd_docs, untaught).count() == odd_docs.count()


def test_quality_on_held_out_texts(spark, odd_docs, no_docs):
    docs, labels = corpus(spark, lambda rng, text: [w + rng.choice(["###", "%%"]) for w in text])
    model = fit_quality(docs, labels, "label")
    assert accuracy(score_quality(docs, *model), labels, "quality") > 0.95
    assert score_quality(odd_docs, *model).where("quality between 0 and 1").count() == odd_docs.count()
    assert score_quality(no_docs, *fit_quality(no_docs, labels.where("false"), "label")).count() == 0


@pytest.mark.parametrize("k", [1, 7])
def test_skipped_blocks_hold_no_nearer_example(k):
    rng = np.random.default_rng(0)
    dense = rng.random((5000, 40)) * (rng.random((5000, 40)) < 0.1)
    dense[:, 0] += 0.01
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    rows, columns = np.nonzero(dense)
    index = BlockMaxIndex(rows, columns, dense[rows, columns], *dense.shape)
    for query in dense[:50]:
        used = np.flatnonzero(query)
        _, scores = index.nearest(used, query[used], k)
        assert np.allclose(scores, np.sort(dense @ query)[::-1][:k])
