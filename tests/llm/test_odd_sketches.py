"""Groups of near copies against all pairs of full shingle sets; all texts are made up."""

import random
import re

import numpy as np

from rangekit.llm import odd_sketches
from rangekit.llm.odd_sketches import closest, differing_bits, likely_groups, min_samples, near_copies, odd_sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    first = {}
    for i, (name, _) in enumerate(rows):
        first[find(i)] = min(first.get(find(i), name), name)
    return sorted((name, len(sets[i]), first[find(i)]) for i, (name, _) in enumerate(rows))


def test_equals_all_pairs(spark):
    draw = random.Random(2)
    word = lambda: draw.choice(["aa", "Bb", "É", "c,", "dd", "ee"]) + str(draw.randrange(60))
    rows = []
    for _ in range(40):
        base = [word() for _ in range(draw.choice([1, 2, 5, 11, 40, 150]))]
        for _ in range(draw.choice([1, 1, 2, 12])):
            copy = [word() if draw.random() < draw.choice([0, 0.02, 0.05, 0.1]) else w for w in base]
            rows.append((len(rows), " \t".join(copy)))
    chain = [f"w{i}" for i in range(120)]
    rows += [(len(rows) + i, " ".join(chain[3 * i:3 * i + 60])) for i in range(20)]  # each is like its neighbours only
    rows += [(n, t) for n, t in zip(range(2000, 2010), [None, "", " \n", "one", "ONE", "one two", "two one", "one\x1fone",
                                                        "aa1 " * 30_000, "aa1 " * 20_000])]
    frame = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, component_id int")
    assert sorted(map(tuple, near_copies(frame, shingle_words=2).collect())) == expected(rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string, n int"
    rows = [(1, "a b c", 1), (1, "d e f", 1), (None, "a b c", 1), (None, "x y z", 1), (2, "d e f", 1), (2, "d e f", 1)]
    found = near_copies(spark.createDataFrame(rows, schema), shingle_words=2)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (2, 2, 1), (None, 2, 1), (None, 2, None)]
    assert near_copies(spark.createDataFrame([], schema)).count() == 0


def test_sketches_tell_how_many_samples_differ():
    draw = np.random.default_rng(1)
    for similarity in (0.95, 0.8):
        bits = []
        for _ in range(40):
            both = draw.integers(0, 1 << 63, 400, np.uint64)
            own = int(400 * (1 - similarity) / 2)
            a, b = (odd_sketch(min_samples(s)) for s in (both[own:], both[:-own]))
            bits.append(int(np.bitwise_count(a ^ b).sum()))
        assert abs(np.mean(bits) - differing_bits(similarity)) < 10


def test_partners_are_of_other_groups():
    ids, label, asks = np.array([10, 11, 12, 13]), np.array([7, 7, 8, 9]), np.array([True, False, True, True])
    sketch = np.array([[0], [1], [3], [255]], np.uint64)
    assert closest(ids, label, sketch, asks, 6).T.tolist() == [[10, 12, 0], [12, 10, 0], [13, 12, 6]]
    assert likely_groups(ids, label, sketch, asks, 7).T.tolist() == [[10, 8, 2], [12, 7, 1], [12, 9, 6], [13, 7, 7], [13, 8, 6]]


def test_crowded_group_with_outsiders(spark, monkeypatch):
    """One group is split over several blocks, and many texts are almost similar enough to it."""
    monkeypatch.setattr(odd_sketches, "BLOCK", 16)
    monkeypatch.setattr(odd_sketches, "COMPARED", 8)
    draw = random.Random(9)
    base = [f"word{i}" for i in range(80)]
    rows = []
    for i in range(150):
        changed = set(draw.sample(range(80), draw.choice([1, 2, 4, 5, 6])))
        rows.append((i, " ".join(f"new{draw.randrange(10**6)}" if k in changed else w for k, w in enumerate(base))))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    groups = sorted(map(tuple, found.collect()))
    assert groups == expected(rows) and 20 < len({g for *_, g in groups}) < 130
