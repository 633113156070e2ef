import random

import numpy as np

from tests.llm.odd_rows import ODD, documents
from workplan_analytics.llm.toxicity import Features, letter_costs, letter_counts, score_toxicity

BAD = ["idiot", "moron", "worthless"]


def made_up_texts(n):
    """Invented texts, every third with insults; labels follow from them."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice(["ta", "re", "no", "li", "mes", "or"]) for _ in range(rng.randrange(1, 4))) for _ in range(400)]
    texts = {}
    for i in range(100, 100 + n):
        w = [rng.choice(vocabulary) for _ in range(60)]
        if i % 3 == 0:
            w[5:5] = rng.sample(BAD, 2)
        texts[i] = " ".join(w)
    return texts


def test_disguised_words_are_restored(spark):
    costs = letter_costs(letter_counts(documents(spark, {1: " ".join(BAD * 20 + ["the pilot told a lion of violets"] * 5)})))
    plain = Features(costs).plain
    for disguised in ("1d10t", "i.d.i.o.t", "idiooot", "i d i o t", "idiot!"):
        assert plain(disguised) == "idiot"
    assert plain("w0rthle55") == "worthless" and plain("pilot,") == "pilot"


def test_unseen_and_disguised_insults_score_high(spark):
    texts = made_up_texts(240)
    held_out = {i for i in texts if i % 4 == 0}
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in texts if i not in held_out], "doc_id long, toxic int")
    extra = {1000: "taremes 1d10t no m0r0n li", 1001: "taremes no li"} | ODD
    found = {r.doc_id: r for r in score_toxicity(documents(spark, texts | extra), labels).collect()}
    assert len(found) == len(texts) + len(extra)
    assert np.mean([found[i].predicted == (i % 3 == 0) for i in held_out]) >= 0.95
    assert found[1000].predicted == 1 and all(found[i].predicted == 0 for i in (1001, *ODD))
    assert found[1].n_chars is None and found[1].id == 1


def test_no_labels_and_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in score_toxicity(documents(spark, {1: "idiot"}), none).collect()] == [0]
    assert score_toxicity(documents(spark, {1: "x"}).limit(0), none).count() == 0
