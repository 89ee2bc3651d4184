"""Token counts under a unigram vocabulary, computed once per shared prefix.

Texts fall into pre-tokens, most of which occur again and again.  The distinct ones of
a batch form a trie.  The score of the best segmentation of a prefix is kept at its
node, so words with a common start share that work, and the terminal nodes hold the
token counts that all occurrences take.
"""

from __future__ import annotations

import base64
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# The published split pattern that belongs to the vocabulary.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_50k.tiktoken"
BATCH_BYTES = 8 << 20


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Pieces of a rank file with log probabilities that fall with their rank, as word frequencies do."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


def count_pieces(words: Iterable[bytes], scores: dict[bytes, float], longest: int) -> Iterator[tuple[bytes, int]]:
    """(word, tokens of its best segmentation) for distinct words; of equal scores, fewer tokens win.

    Sorted words visit the trie depth first: ``path`` holds the nodes from the root to
    the current one, each with its forward score and token count.  A byte outside the
    vocabulary is a token of its own.
    """
    unknown = min(scores.values(), default=0.0) - 10
    path, before = [(0.0, 0)], b""
    for word in sorted(words):
        shared = len(os.path.commonprefix([before, word]))
        del path[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            score, tokens = path[end - 1]
            best = (score + scores.get(word[end - 1:end], unknown), tokens - 1)  # counted down, so that max() prefers fewer
            for start in range(max(0, end - longest), end - 1):
                piece = scores.get(word[start:end])
                if piece is not None:
                    score, tokens = path[start]
                    best = max(best, (score + piece, tokens - 1))
            path.append(best)
        yield word, -path[-1][1]
        before = word


@cache
def _loaded(path: str) -> tuple[dict[bytes, float], int]:
    scores = read_vocabulary(path)
    return scores, max(map(len, scores))


def count_tokens(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text; null and empty texts have none.

    ``vocabulary`` is a rank file that every executor has; by default the one in the folder that
    ``TOKENIZER_DIR`` names.  A column called ``n_tokens`` is replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    @arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        scores, longest = _loaded(path)
        counts, held, size = [], [], 0

        def settle() -> None:
            known = dict(count_pieces({w.encode() for words in held for w in words}, scores, longest))
            counts.extend(sum(known[w.encode()] * n for w, n in words.items()) for words in held)
            held.clear()

        for one in texts:
            one = one.as_py() or ""
            held.append(Counter(m[0] for m in PRE_TOKEN.finditer(one)))
            size += len(one)
            if size > BATCH_BYTES:
                settle()
                size = 0
        settle()
        return pa.array(counts, pa.int64())

    return docs.withColumn("n_tokens", tokens(F.col(text)))
