"""Token counts of documents under a byte-pair vocabulary, without producing token ids."""

from __future__ import annotations

import heapq
import os
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm import byte_level
from medledger.llm.corpus import map_texts, read_table


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left when the adjacent pair of lowest rank (leftmost first) is merged until none has a rank.

    The symbols form a doubly linked list; a heap holds the candidate pairs.  A popped pair that an
    earlier merge has changed no longer matches the list and is skipped.
    """
    n = left = len(symbols)
    if n < 2:
        return n
    following, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank = ranks.get
    heap = [(r, i, symbols[i], symbols[i + 1]) for i in range(n - 1)
            if (r := rank((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, first, second = heapq.heappop(heap)
        j = following[i]
        if j >= n or symbols[i] != first or symbols[j] != second:
            continue
        merged = symbols[i] = first + second
        symbols[j] = ""
        left -= 1
        k = following[i] = following[j]
        if k < n:
            before[k] = i
            if (r := rank((merged, symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, merged, symbols[k]))
        h = before[i]
        if h >= 0 and (r := rank((symbols[h], merged))) is not None:
            heapq.heappush(heap, (r, h, symbols[h], merged))
    return left


@cache
def counter(vocabulary_path: str) -> byte_level.ChunkedText:
    vocabulary = byte_level.load_vocabulary(vocabulary_path)
    pairs = (m if isinstance(m, list) else m.split(" ") for m in vocabulary["model"]["merges"])
    ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
    letters = byte_level.byte_letters()

    def count(token: str) -> int:
        return count_after_merges([letters[b] for b in token.encode()], ranks)

    return byte_level.ChunkedText(vocabulary, count, total=sum, special=lambda _: 1)


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    Empty and null texts have no tokens.  Repeated rows and rows with a null id are counted like any other;
    further columns of ``docs`` are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def make():
        text_values = counter(vocabulary_path).values

        def apply(ids, texts):
            return {"doc_id": ids, "n_bytes": [len(t.encode()) for t in texts],
                    "n_tokens": [sum(text_values(t)) for t in texts]}
        return apply

    counts = map_texts(docs, f"doc_id {id_type}, n_bytes long, n_tokens long", make, id_col, text_col)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, folder, "documents"), path)
