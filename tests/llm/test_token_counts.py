"""Counts from the shared trie equal those of each word on its own."""

import base64
import random

from rangekit.llm.token_counts import count_pieces, count_tokens


def alone(word, scores):
    """Best (score, fewest tokens) over all segmentations of one word."""
    if not word:
        return 0.0, 0
    options = []
    for i in range(len(word)):
        if word[i:] in scores:
            score, tokens = alone(word[:i], scores)
            options.append((score + scores[word[i:]], tokens - 1))
    return max(options)


def test_shared_prefixes():
    draw = random.Random(1)
    text = lambda n: bytes(draw.choices(b"abc", k=n))
    scores = {b"a": -3.0, b"b": -4.0, b"c": -5.0} | {text(draw.randint(2, 4)): -float(draw.randint(3, 9)) for _ in range(20)}
    words = {text(draw.randint(0, 9)) for _ in range(200)}
    assert dict(count_pieces(words, scores, 4)) == {w: -alone(w, scores)[1] for w in words}


def test_documents(spark, tmp_path):
    pieces = [b"a", b"b", b" ", b"ab", b" ab"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(b"%s %d\n" % (base64.b64encode(p), i) for i, p in enumerate(pieces)))
    docs = spark.createDataFrame([(1, "ab ab", 7), (2, None, 7), (3, "", 7), (4, "ab " * 50_000, 7), (5, "é", 7)],
                                 "doc_id long, text string, n_tokens int")
    found = dict(count_tokens(docs, vocabulary=str(path)).select("doc_id", "n_tokens").collect())
    assert found[1] == 2 and found[2] == found[3] == 0 and found[5] == 2
    assert found[4] == 50_001
    assert count_tokens(docs.limit(0), vocabulary=str(path)).count() == 0
