"""Each stage's decisions show in the documents it returns."""

import random
from collections import Counter

from rangekit.llm import stages
from rangekit.llm.mixing import mix_sources

COLUMNS = "doc_id long, text string, source string, n_chars long, size string"


def test_mix_reads_documents_as_often_as_decided(spark):
    draw = random.Random(6)
    space = lambda: draw.choice([" ", "\n", " \t ", "\u00a0 "])
    docs = []
    for i in range(400):
        text = space() + "".join(f"wörd{draw.randrange(99)}{space()}" for _ in range(draw.randint(1, 40)))
        docs.append((i, text, draw.choices(["a", "b", "c", None], [9, 8, 1, 2])[0], len(text), "own"))
    docs += [(900, None, "a", None, "own"), (901, " ", "b", 1, "own")]
    frame = spark.createDataFrame(docs, COLUMNS)
    decided = {r.doc_id: r for r in mix_sources(frame, stages.MIX_WEIGHTS, share=1.5).collect()}
    rows = stages.mix(spark, frame, "").collect()
    assert set(Counter(r.doc_id for r in rows)) == {i for i, r in decided.items() if r.taken}
    assert any(r.taken == 0 < r.size for r in decided.values()) and any(r.taken > r.size for r in decided.values())
    words = lambda text: [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
    taken, partly = Counter(), 0
    for r in rows:
        whole = decided[r.doc_id].text
        assert r["size"] == "own" and r.n_chars == len(r.text) and whole.startswith(r.text)
        assert words(r.text) == words(whole)[:len(words(r.text))]
        partly += r.text != whole
        taken[r.doc_id] += len(words(r.text))
    assert partly and taken == {i: r.taken for i, r in decided.items() if r.taken}


def test_near_copies_keep_different_texts_of_one_id(spark):
    draw = random.Random(7)
    one, two, three = (" ".join(f"word{draw.randrange(400)}" for _ in range(200)) for _ in range(3))
    docs = [(1, one), (1, two), (1, two), (2, one), (3, three), (3, one), (4, three + " end"), (None, one), (None, one)]
    frame = spark.createDataFrame([(*d, "a", None, "own") for d in docs], COLUMNS)
    kept = stages.drop_near_copies(spark, frame, "")
    assert kept.columns == frame.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, one), (1, two), (3, three), (None, one), (None, one)])
