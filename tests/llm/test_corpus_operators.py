"""Corpus operators against plain loops over small made-up rows."""

import os
import random
import subprocess
import sys

import numpy as np
import xxhash
from pyspark.sql import functions as F

from rangekit.llm.decontamination import find_benchmark_passages, normalised
from rangekit.llm.mixing import mix_sources
from rangekit.llm.simhash import simhash_groups
from rangekit.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from rangekit.llm.url_rules import judge_urls

WORDS = [f"word{i}" for i in range(400)]


def fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    draw = random.Random(2)
    docs = [(1, None), (2, ""), (3, " \n"), (4, "one"), (4, "one"), (None, "one")]
    for i in range(10, 130, 3):
        words = draw.choices(WORDS, k=300)
        near = [*words[:-1], "changed"]
        docs += [(i, " ".join(words)), (i + 1, " ".join(words).upper()), (i + 2, " ".join(near))]
    found = simhash_groups(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, component_id int"))
    prints = [fingerprint(t) for _, t in docs]
    group = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min(d for (d, _), other in zip(docs, group) if other == g and d is not None) for g in set(group)}
    expected = [(d, np.uint64(p).view(np.int64).item(), first[g]) for (d, _), p, g in zip(docs, prints, group)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def passages_by_search(text, items):
    words = normalised((text or "").encode()).split()
    hit, found = set(), set()
    for item_id, item in items:
        own = normalised((item or "").encode()).split()
        n = min(10, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages(spark):
    draw = random.Random(3)
    items = [(i, " ".join(draw.choices(WORDS, k=draw.choice([1, 5, 10, 30])))) for i in range(30)] + [(90, None), (91, "?!")]
    docs = [(0, None), (1, ""), (2, items[3][1].upper().replace(" ", ", "))]
    for i in range(3, 60):
        own = draw.choice(items[:30])[1].split()
        docs.append((i, " ".join(draw.choices(WORDS, k=20) + own[draw.randrange(2):] + draw.choices(WORDS, k=20))))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: passages_by_search(t, items) for i, t in docs}
    for block_bytes in (1 << 20, 600):
        rows = find_benchmark_passages(frame, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in rows} == expected
    assert find_benchmark_passages(frame, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_mixture(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(WORDS, k=draw.randint(0, 60))), draw.choice(["a", "a", "a", "b", None]), "x")
            for i in range(600)] + [(900, None, "b", "x"), (901, "w " * 2000, "a", "x"), (None, "w", "c", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    found = mix_sources(frame, (3.0, 1.0, 2.0), share=1.5).collect()
    assert len(found) == len(rows)
    assert sorted(found, key=str) == sorted(mix_sources(frame.repartition(3), (3.0, 1.0, 2.0), share=1.5).collect(), key=str)
    total = sum(r.size for r in found)
    targets = {r.source: r.target for r in found}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert all(0 <= r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 8


def test_mixture_with_a_source_without_words(spark):
    rows = [(1, None, "empty"), (2, "", "empty"), (3, "one two three", "full"), (4, " ", None)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (3.0, 1.0, 2.0), share=1.5)
    taken = {r.doc_id: (r.source_size, r.target, r.taken) for r in found.collect()}
    assert taken.keys() == {1, 2, 3, 4} and taken[1] == taken[2] == taken[4] == (0, 0.0, 0)
    assert taken[3][:2] == (3, 4.5) and abs(taken[3][2] - 4.5) <= 2


def test_url_verdicts(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    urls = {"http://Example.com/en/a?x": "example.com/en/", "http://www.example.com/en/": "www.example.com/en/",
            "https://a.b.net/es/1#/": "net/es/", "http://a.net/": None, "http://notexample.com/en/": "com/",
            "http://example.com": None, "example.com/en/": None, "": None, None: None, "x://com/": "com/"}
    pages = spark.createDataFrame([(u, 1) for u in [*urls, *urls]], "url string, rule int")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    verdicts = {h + p: v for h, p, v in rules} | {None: "allow"}
    assert sorted(map(str, ((r.url, r.rule, r.verdict) for r in found.collect()))) == sorted(
        map(str, ((u, r, verdicts[r]) for u, r in [*urls.items(), *urls.items()])))


def test_toxicity(spark):
    """Texts are made up; invented insults mark the toxic ones."""
    draw = random.Random(5)
    insults = ["grobblehead", "snivelwort", "muckbrain"]
    rows = []
    for i in range(900):
        words = draw.choices(WORDS, k=60)
        if i % 3 == 0:
            for at in draw.sample(range(60), 4):
                words[at] = draw.choice(insults)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    frame = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(frame.filter("doc_id < 600"))
    held = score_toxicity(frame.filter("doc_id >= 600"), model).collect()
    right = [(r.toxicity >= 0.7) == bool(r.toxic) for r in held]
    assert sum(right) / len(right) > 0.95 and all(0 <= r.toxicity <= 1 for r in held)
    assert score_toxicity(frame, fit_toxicity(frame.limit(0))).filter("toxicity > 0.01").count() == 0
    copied = frame.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40)))).drop("copy")
    assert fit_toxicity(copied, max_toxic=50, max_ordinary=50) == fit_toxicity(frame, max_toxic=50, max_ordinary=50)


FIT = """
import random
from rangekit.llm.toxicity import fit_texts
draw = random.Random(1)
text = lambda extra: " ".join(draw.choices([f"word{i}" for i in range(3000)] + extra, k=40)).encode()
print(fit_texts([text(["grobblehead"] * 300) for _ in range(60)], [text([]) for _ in range(90)]))
"""


def test_toxicity_model_is_the_same_in_every_process():
    """Texts are made up; an invented insult marks the toxic ones."""
    fitted = {subprocess.run([sys.executable, "-c", FIT], env=os.environ | {"PYTHONHASHSEED": seed, "PYTHONPATH": os.pathsep.join(sys.path)},
                             capture_output=True, text=True, check=True).stdout for seed in "123"}
    assert len(fitted) == 1 and "grobb" in fitted.pop()


def test_toxicity_sample_holds_what_the_model_takes(spark):
    """Texts are made up."""
    docs = spark.createDataFrame([(i, f"text {i // 3}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 300, 2)], "doc_id long, toxic int")
    few = labelled_sample(docs, labels, max_toxic=9, max_ordinary=20)
    assert few.select("text").distinct().count() <= 29
    sizes = {"max_toxic": 9, "max_ordinary": 20}
    assert fit_toxicity(few, **sizes) == fit_toxicity(docs.join(labels, "doc_id"), **sizes)
