"""Toxic texts found by how well two zstandard dictionaries compress them.

One dictionary holds strings typical of texts labelled toxic, the other strings
typical of ordinary texts; both share their most common words.  A window of a
few words that shrinks clearly more with the first dictionary reads like toxic
text.  The largest savings of a text, calibrated on labelled texts that no
dictionary saw, give its score.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .text import utf8, words_of

WINDOW_WORDS = 6
SHARED_BYTES = 2048
TAIL_BYTES = 40


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the calibration of the savings they give."""

    toxic: bytes
    ordinary: bytes
    tail: bytes
    weights: tuple[float, ...]

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.toxic), _compressor(self.ordinary)

    def score(self, savings: np.ndarray) -> float:
        """Probability of the toxic label for a text's largest savings."""
        return float(_sigmoid(np.dot(self.weights, np.append(savings, 1.0))))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Short windows need short matches; frames carry no sizes or ids, so lengths differ by matches alone.
    params = zstandard.ZstdCompressionParameters(
        window_log=14, hash_log=12, chain_log=12, search_log=6, min_match=5, target_length=1,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _pieces(text: bytes) -> set[bytes]:
    """Words with their spaces, and their inner strings of six and eight bytes."""
    out = set()
    for word in set(words_of(text)):
        padded = b" " + word + b" "
        if 5 < len(padded) <= 12:
            out.add(padded)
        for n in (6, 8):
            out.update(padded[i:i + n] for i in range(len(padded) - n + 1))
    return out


def typical_strings(own: list[bytes], other: list[bytes], per_text: int = 4, lift: float = 20.0) -> list[bytes]:
    """Strings that mark ``own`` texts and hardly occur in ``other`` ones.

    Strings are taken greedily by how many texts they mark that have fewer than
    ``per_text`` marks yet.  Copies of one text share their marks, so what only
    those copies say is not taken for the speech of the class.
    """
    least = max(3, len(own) // 400)
    counts: Counter = Counter()
    for text in own:
        counts.update(_pieces(text))
    counts = Counter({p: n for p, n in counts.items() if n >= least})
    against: Counter = Counter()
    for text in other:
        against.update(p for p in _pieces(text) if p in counts)
    kept = {p for p, n in counts.items() if n / len(own) > lift * (against[p] + 0.5) / max(1, len(other))}
    where = defaultdict(list)
    for i, text in enumerate(own):
        for piece in _pieces(text) & kept:
            where[piece].append(i)
    missing = [per_text] * len(own)
    heap = [(-len(texts), -len(piece), piece) for piece, texts in where.items()]
    heapq.heapify(heap)
    chosen = []
    while heap:
        gain, length, piece = heapq.heappop(heap)
        now = sum(missing[i] > 0 for i in where[piece])
        if now < least:
            continue
        if now < -gain:
            heapq.heappush(heap, (-now, length, piece))
            continue
        chosen.append(piece)
        for i in where[piece]:
            missing[i] -= 1
    return chosen


def _largest_savings(text: bytes, toxic, ordinary, tail: bytes) -> np.ndarray:
    """The three largest savings of a text's windows, and their mean over all windows."""
    words = words_of(text)
    savings = [0, 0, 0]
    total = 0
    for i in range(0, len(words), WINDOW_WORDS):
        window = b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" " + tail
        saved = len(ordinary.compress(window)) - len(toxic.compress(window))
        total += saved
        if saved > savings[0]:
            savings = sorted([saved, *savings[1:]])
    return np.array([*savings[::-1], 10.0 * total * WINDOW_WORDS / max(len(words), 30)])


def _calibrate(x: np.ndarray, y: np.ndarray, penalty: float = 0.05) -> tuple[float, ...]:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + penalty * w)
    return tuple(float(v) for v in w)


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                    max_toxic: int = 1000, max_ordinary: int = 3000, max_length: int = 20_000) -> DataFrame:
    """Texts and labels that hold everything ``fit_toxicity`` takes from all labelled documents.

    Only hashes of the texts are joined with the labels and sorted; the texts
    themselves are read again for those few.
    """
    hashes = docs.filter(F.length(text) <= max_length).select(doc_id, F.xxhash64(text).alias("h"))
    marked = hashes.join(labels.select(doc_id, label), doc_id)
    wanted = {r.h for value, most in ((1, max_toxic), (0, max_ordinary))
              for r in marked.filter(F.col(label) == value).select("h").distinct().orderBy("h").limit(most).collect()}
    found = docs.filter(F.xxhash64(text).isin(list(wanted))).select(doc_id, text)
    return found.join(labels.select(doc_id, label), doc_id).select(text, label)


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", max_toxic: int = 1000,
                 max_ordinary: int = 3000, max_length: int = 20_000) -> ToxicityModel:
    """Fit dictionaries and calibration on a bounded sample of labelled texts.

    The sample is the first ``max_toxic`` and ``max_ordinary`` distinct texts by
    hash, of at most ``max_length`` characters each; every third one calibrates.
    Null labels and texts are left out.  Without examples of both classes every
    text scores the share of toxic labels seen, or 0 without labels.
    """
    texts = {}
    for value, most in ((1, max_toxic), (0, max_ordinary)):
        rows = (labelled.filter((F.col(label) == value) & (F.length(text) <= max_length))
                .select(F.xxhash64(text).alias("h"), utf8(text).alias("t"))
                .distinct().orderBy("h", "t").limit(most).collect())
        texts[value] = [bytes(r.t) for r in rows]
    return fit_texts(texts[1], texts[0])


def fit_texts(toxic: list[bytes], ordinary: list[bytes]) -> ToxicityModel:
    """Fit dictionaries and calibration on distinct texts of both classes; every third one calibrates."""
    texts = {0: ordinary, 1: toxic}
    if min(len(texts[0]), len(texts[1])) < 3:
        share = len(texts[1]) / max(1, len(texts[0]) + len(texts[1]))
        odds = float(np.log(share / (1 - share))) if 0 < share < 1 else (30.0 if share else -30.0)
        return ToxicityModel(b"toxic   ", b"ordinary", b"", (0.0, 0.0, 0.0, 0.0, odds))
    train = {k: [t for i, t in enumerate(v) if i % 3] for k, v in texts.items()}
    common: Counter = Counter()
    for t in train[0]:
        common.update(set(words_of(t)))
    # Equal counts go by the word, so that every process takes the same ones.
    common = b" ".join(sorted(common, key=lambda word: (-common[word], word))[:2000])
    shared = common[:SHARED_BYTES]
    # The strings found first stand last, where references to them are shortest.
    own = b"".join(reversed(typical_strings(train[1], train[0])))[-SHARED_BYTES:]
    plain = common[SHARED_BYTES:SHARED_BYTES + len(own)].rjust(len(own))
    model = ToxicityModel(shared + own, shared + plain, shared[-TAIL_BYTES:], ())
    compressors = model.compressors()
    held = [(t, k) for k, v in texts.items() for i, t in enumerate(v) if i % 3 == 0]
    x = np.array([_largest_savings(t, *compressors, model.tail) for t, _ in held])
    return ToxicityModel(model.toxic, model.ordinary, model.tail, _calibrate(x, np.array([k for _, k in held])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   score: str = "toxicity") -> DataFrame:
    """Add each whole text's toxicity between 0 and 1.

    Null and empty texts score as texts without any toxic window; a column that
    already has the score's name is replaced; all others stay as they are.
    """
    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        toxic, ordinary = model.compressors()
        for batch in batches:
            yield pa.array([model.score(_largest_savings(t.as_py(), toxic, ordinary, model.tail)) for t in batch],
                           pa.float64())

    return docs.withColumn(score, toxicity(utf8(text)))
