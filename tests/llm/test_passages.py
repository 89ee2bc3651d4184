"""Repeated passages are cut exactly as a search of every string finds them."""

import random

from rangekit.llm import passages
from rangekit.llm.passages import remove_repeats

LENGTH = 100


def brute_force(docs):
    """Kept bytes per id, by looking up every string of LENGTH bytes."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        keep = [True] * len(data)
        for i in range(len(data) - LENGTH + 1):
            piece = data[i:i + LENGTH]
            if piece in seen:
                keep[i:i + LENGTH] = [False] * LENGTH
            seen.add(piece)
        out[doc_id] = bytes(b for b, k in zip(data, keep) if k)
    return out


def made_up_documents():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéñ", k=draw.randint(2, 9))) for _ in range(500)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared = [prose(12), prose(25), prose(60)]
    docs = [(None, shared[1]), (0, None), (1, ""), (2, "a" * 700), (3, "ab" * 300 + "a" * 150), (4, prose(2000))]
    for i in range(5, 120):
        docs.append((i, " ".join(draw.choice([prose(draw.randint(1, 30)), draw.choice(shared)]) for _ in range(5))))
    near = docs[4 + 20][1]
    docs += [(200, near), (201, near), (202, near.replace("a", "x", 1)), (203, prose(5) + near)]
    alone = prose(300)
    docs += [(204, alone), (205, alone[:900] + "x" + alone[901:])]
    return docs + [docs[24], docs[-2], docs[-2], docs[-1]]


def check(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, removed int")
    found = [(r.doc_id, bytes(r.kept)) for r in remove_repeats(frame, LENGTH).collect()]
    kept = brute_force(docs)
    assert sorted(found, key=str) == sorted(((i, kept[i]) for i, _ in docs), key=str)


def test_matches_brute_force(spark):
    check(spark)


def test_keys_with_many_segments(spark, monkeypatch):
    monkeypatch.setattr(passages, "COLLECTION", 8)
    check(spark)


def test_periodic_text_alone(spark):
    """Passages that overlap their own copy, in a text short enough for one segment."""
    docs = [(1, "a" * 150), (2, "bc" * 60), (3, "short")]
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(
        spark.createDataFrame(docs, "doc_id long, text string"), LENGTH).collect()}
    assert found == brute_force(docs)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
