"""The model beats single words on held-out text, and its counts are exact."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rangekit.llm.language_model import STRENGTH, draw_tables, perplexity, score_texts
from rangekit.session import checkpoint_dir

SCHEMA = "doc_id long, text string, score int"


def made_up_texts(n):
    """Texts in which each word is mostly followed by one of two others."""
    draw = random.Random(4)
    out = []
    for i in range(n):
        word, words = 0, []
        for _ in range(60):
            word = (word * 3 + draw.choice([1, 2])) % 50 if draw.random() < 0.9 else draw.randrange(50)
            words.append(f"W{word}")
        out.append((i, " ".join(words), 0))
    return out


def test_scores(spark):
    rows = made_up_texts(300) + [(1000, None, 0), (1001, "", 0), (1001, "", 0), (None, "w1", 0), (1005, "w1 " * 30_000, 0)]
    found = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 != 1).collect()
    assert len(found) == len(rows)
    train = Counter()
    for i, text, _ in rows:
        if i is not None and i % 5 != 1:
            train.update([*(text or "").lower().split(), None])
    texts = {i: text for i, text, _ in rows}
    for r in found:
        tokens = [*(texts[r.doc_id] or "").lower().split(), None]
        base = sum(math.log10((train[t] + 0.5) / (train.total() + 0.5 * (len(train) + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in train for t in tokens), train.total())
        assert r.base_score == pytest.approx(base)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 300 and not r.train]
    n = sum(r.n_tokens for r in held)
    assert perplexity(sum(r.score for r in held), n) < 0.4 * perplexity(sum(r.base_score for r in held), n)


def test_tables_of_two_customers():
    """The second customer of a dish opens a table as often as the process says."""
    n, discount, parent, others = 200_000, 0.6, 0.3, 5
    drawn = draw_tables(np.full(n, 2), np.full(n, parent), np.full(n, others), discount, np.random.default_rng(1))
    fresh = (STRENGTH + discount * (others + 1)) * parent
    assert (drawn == 2).mean() == pytest.approx(fresh / (fresh + 1 - discount), abs=0.01)


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b", 0)], SCHEMA)
    assert score_texts(table, F.lit(False)).first().score == pytest.approx(0.0, abs=5)
    assert score_texts(table.limit(0), F.lit(True)).count() == 0


def test_little_is_stored(spark):
    """What the model keeps on disk before it scores is less than the texts take."""
    draw = random.Random(5)
    rows = [(i, " ".join(f"W{draw.randrange(5000)}" for _ in range(300)), 0) for i in range(2000)]
    table = spark.createDataFrame(rows, SCHEMA)
    folder = Path(checkpoint_dir(spark).removeprefix("file://"))
    stored = lambda: sum(file.stat().st_size for file in folder.rglob("*") if file.is_file())
    before = stored()
    score_texts(table, F.col("doc_id") % 5 != 1)
    assert stored() - before < sum(len(text) for _, text, _ in rows)
