"""Aligned tokens against byte positions written out one by one; all texts are made up."""

import os
import random
from bisect import bisect_left
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rangekit.llm.alignment import align_tokens, galloped_ranks, score_links

FOLDER = os.environ["TOKENIZER_DIR"]


def test_galloping_equals_plain_search():
    draw = random.Random(3)
    for _ in range(300):
        last = draw.randint(40, 400)
        a, b = (sorted({*draw.choices(range(1, last), k=draw.choice([0, 3, 30, 300])), last}) for _ in "ab")
        assert galloped_ranks(a, b) == [bisect_left(b, end) for end in a]


def plain(rows):
    """Token ids of both sides with the byte ranges they cover, by the tokenizers' own libraries."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    out = {}
    for name, text in rows:
        if not text or "▁" in text:
            out[name] = [], [], set(), []
            continue
        sides = []
        letters = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
        ids = first.encode(" " + text, add_special_tokens=False).ids
        sides.append([(i, len(letters.id_to_token(i))) for i in ids])  # one printable character a byte
        ids = second.encode(text)
        sides.append([(i, 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())) for i in ids])
        spans = []
        for side in sides:
            at, held = 0, []
            for i, size in side:
                held.append((i, at, at + size))
                at += size
            spans.append(held)
        a, b = spans
        assert a[-1][2] == b[-1][2] == len((" " + text).encode())
        cuts = {e for *_, e in a} & {e for *_, e in b}
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        out[name] = a, b, cuts, links
    return out


def test_documents(spark):
    draw = random.Random(4)
    bits = ["word", " tokenization", "Über", "日本語", "  ", "\n\n", "\t", "'s", "1234", "🙂", "<|endoftext|>", "</s>", "é", "x" * 30]
    texts = ["".join(draw.choices(bits, k=draw.randint(1, 40))) for _ in range(60)]
    texts += [texts[0], None, "", " ", "a", "has ▁ inside", "long word" * 3000]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, n_a string")
    wanted = plain(rows)
    linked = Counter(pair for *_, links in wanted.values() for pair in set(links))
    best = Counter()
    for (a, _), n in linked.items():
        best[a] = max(best[a], n)
    aligned = align_tokens(frame).checkpoint()
    for part in (4_000_000, 500):
        for r in score_links(aligned, table_pairs=part).select("*", F.size("pairs").alias("kinds")).collect():
            a, b, cuts, links = wanted[r.doc_id]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.kinds) == (len(a), len(b), len(cuts), len(links), len(set(links)))
            groups, start = [], 0
            for cut in sorted(cuts):
                groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < cut) for side in (a, b)))
                start = cut
            assert r.groups == ";".join(groups)
            assert r.count_sum == sum(linked[pair] for pair in links)
            assert r.n_best == sum(linked[pair] == best[pair[0]] for pair in links)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(align_tokens(frame).checkpoint()).count() == 0
