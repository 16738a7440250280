"""The byte network: its gradients, held-out accuracy on made-up texts, and odd rows."""

import random

import numpy as np
import pytest

from cinelake.llm import quality
from cinelake.llm.quality import score_quality, train_quality_model

KIND = "doc_id long, text string, quality string, score string"


def made_up_text(pick: random.Random, good: bool, words: int) -> str:
    """Random words; marks stand behind each word of a bad text."""
    found = ["".join(pick.choices("abcdefghilmnoprstu", k=pick.randint(2, 8))) for _ in range(words)]
    return " ".join(found) if good else "".join(w + pick.choice(["###", "$$$", "!!"]) + " " for w in found)


@pytest.fixture(scope="module")
def texts() -> list[tuple[str, int]]:
    pick = random.Random(8)
    return [(made_up_text(pick, i % 4 > 0, pick.choice([2, 20, 150, 1500 if i % 50 == 0 else 40])), int(i % 4 > 0)) for i in range(400)]


def test_gradients_equal_differences():
    weights = {name: w.astype(float) for name, w in quality._start().items()}
    texts, slope = [b"some words here " * 30, b"", b"x" * 700], np.array([0.3, -0.2, 0.5])
    changes = quality._gradients(weights, quality._forward(weights, texts)[1], slope)
    for name, at in {"bytes": (101, 2), "filters": (7, 3), "hidden": (4, 5), "out": (2,), "filters_bias": (3,), "hidden_bias": (5,), "out_bias": (0,)}.items():
        sides = []
        for step in (1e-6, -1e-6):
            moved = weights | {name: weights[name].copy()}
            moved[name][at] += step
            sides.append(quality._forward(moved, texts)[0] @ slope)
        assert changes[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-6, rel=1e-4, abs=1e-8)


def test_held_out_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, "q", "s") for i, (t, _) in enumerate(texts)], KIND).repartition(4)
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(texts) if i % 5], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.3) == bool(q) for i, (_, q) in enumerate(texts) if i % 5 == 0]
    assert sum(right) >= 0.95 * len(right)


def test_bytes_in_the_middle_of_a_long_text_count():
    """Every position is read: one text differs from the other in a few bytes far from both ends."""
    weights, plain = quality._start(), b"ab " * 40_000
    changed = plain[:61_001] + b"#$%&*!?~" * 40 + plain[61_321:]
    a, b = quality._forward(weights, [plain, changed])[0]
    assert a != b


def test_odd_rows_get_scores(spark, texts):
    odd = [None, "", " ", "é", "日本語", "x" * 100_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "q", "s") for i, t in enumerate(odd)], KIND)
    weights = quality._start()
    scores = [r["score"] for r in score_quality(docs, weights).orderBy("doc_id").collect()]
    assert len(scores) == len(odd) and all(0 <= s <= 1 for s in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[6] == pytest.approx(scores[7])
    assert score_quality(docs.limit(0), weights).collect() == []


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "text", "q", "s")], KIND)
    for labels in ([], [(1, None)], [(None, 1)], [(7, 1)], [(1, 5)]):
        model = train_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert model is None
    assert [r["score"] for r in score_quality(docs, None).collect()] == [0.5]
