"""Packing of tokenised documents into training sequences of fixed capacity.

The documents' lengths form a histogram of at most ``capacity`` bars, whatever the corpus size.  Patterns
of two or three lengths that fill a sequence exactly are fitted to it by non-negative least squares;
rounded, they place most pieces without any waste.  What the patterns leave is packed best fit first.
Spark then gives every piece its place: the k-th piece of a length takes the k-th slot of that length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medledger.llm import byte_level
from medledger.llm.corpus import map_texts, read_table, saved

END_OF_DOCUMENT = 0
# Pieces of one length are numbered in windows of about this many rows.
ROWS_PER_WINDOW = 10_000

Layout = list[tuple[tuple[int, ...], int]]  # lengths that share a sequence, and how many sequences


def exact_patterns(capacity: int, present: np.ndarray) -> np.ndarray:
    """Rows (a, b, c), a >= b >= c, of present lengths that sum to ``capacity``; c is 0 in pairs."""
    rows = []
    for c in range(capacity // 3 + 1):
        if c and not present[c]:
            continue
        b = np.arange(max(c, 1), (capacity - c) // 2 + 1)
        a = capacity - c - b
        keep = present[a] & present[b]
        rows.append(np.stack([a[keep], b[keep], np.full(keep.sum(), c)], axis=1))
    return np.concatenate(rows)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """x >= 0 that brings the lengths used by x copies of the patterns closest to the histogram.

    Accelerated projected gradient; the memory needed is that of the patterns.
    """
    size = len(histogram)
    weight = np.ones(size)
    weight[0] = 0.0  # the absent third length of a pair

    def used(x):
        return sum(np.bincount(column, x, size) for column in patterns.T) * weight

    def gradient(x):
        gap = (used(x) - histogram) * weight
        return sum(gap[column] for column in patterns.T)

    probe = np.ones(len(patterns))
    for _ in range(20):  # power iteration for the step length
        probe = sum(used(probe)[column] * weight[column] for column in patterns.T)
        norm = np.linalg.norm(probe)
        probe /= norm
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        ahead = np.maximum(y - gradient(y) / (1.05 * norm), 0)
        t_next = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y = ahead + (t - 1) / t_next * (ahead - x)
        x, t = ahead, t_next
    return x


def round_repeats(patterns: np.ndarray, repeats: np.ndarray, left: np.ndarray) -> Layout:
    """Repeat counts rounded down, largest first, as far as ``left`` (which they reduce) has the lengths.

    What rounding leaves is a mix of all lengths, which best fit packs with little waste.
    """
    layout = []
    for p in np.argsort(-repeats, kind="stable"):
        if repeats[p] < 1:
            break
        lengths = tuple(int(v) for v in patterns[p] if v)
        times = min(int(repeats[p]), *(int(left[v]) // lengths.count(v) for v in lengths))
        if times > 0:
            for v in lengths:
                left[v] -= times
            layout.append((lengths, times))
    return layout


def best_fit(left: np.ndarray, capacity: int) -> Layout:
    """Best-fit-decreasing over the histogram: equal lengths move together into equally open sequences."""
    open_by_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            space = min((s for s, bins in open_by_space.items() if s >= length and bins), default=None)
            if space is None:
                per_bin = min(capacity // length, count)
                lengths, bins = (length,) * per_bin, count // per_bin
                open_by_space[capacity - length * per_bin].append((lengths, bins))
                count -= bins * per_bin
                continue
            lengths, bins = open_by_space[space].pop()
            per_bin = min(space // length, count)
            times = min(bins, count // per_bin)
            if times < bins:
                open_by_space[space].append((lengths, bins - times))
            open_by_space[space - length * per_bin].append((lengths + (length,) * per_bin, times))
            count -= times * per_bin
    return [entry for bins in open_by_space.values() for entry in bins]


def plan_layout(histogram: np.ndarray, capacity: int) -> Layout:
    """Which lengths share sequences; ``histogram[n]`` counts the pieces of length n."""
    left = histogram.astype(np.int64).copy()
    layout = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    if len(patterns := exact_patterns(capacity, left > 0)):
        layout += round_repeats(patterns, fit_repeats(patterns, left), left)
    return layout + best_fit(left, capacity)


def slots(layout: Layout, capacity: int) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, first sequence, offset) in order of rank."""
    found, ranks, sequence = defaultdict(list), np.zeros(capacity + 1, np.int64), 0
    for lengths, times in layout:
        offset = 0
        for length in lengths:
            found[length].append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in found.items()}


@cache
def encoder(vocabulary_path: str) -> byte_level.ChunkedText:
    """Tokens to their ids as little-endian 32-bit numbers.

    In these vocabularies an id is also the rank of its merge, which is what the fast encoder needs.
    """
    vocabulary, byte_of = byte_level.load_vocabulary(vocabulary_path), byte_level.letter_bytes()
    added = {token["id"] for token in vocabulary.get("added_tokens", [])}
    ranks = {bytes(map(byte_of.__getitem__, text)): i for text, i in vocabulary["model"]["vocab"].items()
             if i not in added}
    encoding = tiktoken.Encoding("vocabulary", pat_str=byte_level.TOKEN_PATTERN.pattern, mergeable_ranks=ranks,
                                 special_tokens={})

    def encode(token: str) -> bytes:
        return array("I", encoding.encode_ordinary(token)).tobytes()

    return byte_level.ChunkedText(vocabulary, encode, total=b"".join,
                                  special=lambda token: array("I", [token]).tobytes())


def pieces(docs: DataFrame, vocabulary_path: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenised documents, ended by id 0; one longer than ``capacity`` is cut so that only its first piece is short."""
    id_type = docs.schema[id_col].dataType.simpleString()
    end, width = array("I", [END_OF_DOCUMENT]).tobytes(), 4 * capacity

    def make():
        text_values = encoder(vocabulary_path).afresh().values

        def apply(ids, texts):
            out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            for doc_id, text in zip(ids, texts):
                tokens = b"".join([*text_values(text), end])
                cuts = [0, *range(len(tokens) % width or width, len(tokens) + 1, width)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row = (doc_id, piece, a // 4, (b - a) // 4, zlib.crc32(memoryview(tokens)[a:b]))
                    for column, value in zip(out.values(), row):
                        column.append(value)
            return out
        return apply

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return map_texts(docs, schema, make, id_col, text_col)


def packed_sequences(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Empty and null texts are documents of one token, the end.  Repeated rows and null ids are packed like
    any other row; an empty table gives no rows; further columns of ``docs`` are ignored.
    """
    cut = saved(pieces(docs, vocabulary_path, capacity, id_col, text_col))
    rows, windows = cut.count(), 1
    windows = max(1, rows // ROWS_PER_WINDOW)
    dealt = cut.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(windows)))
    # Windows are cut by length and deal, so a length that many documents share stays spread out.
    counts = dealt.groupBy("length", "deal").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        histogram[row.length] = row.n
    table = docs.sparkSession.sparkContext.broadcast(slots(plan_layout(histogram, capacity), capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("deal")) - F.col("n")
    ranked = (dealt.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32")) - 1)
        .join(counts.select("length", "deal", before.alias("before")), ["length", "deal"])
        .select(*cut.columns, (F.col("rank") + F.col("before")).alias("rank")))

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            sequence, offset = np.zeros((2, len(length)), np.int64)
            for value in np.unique(length):
                own = length == value
                first_rank, first_sequence, offsets = table.value[int(value)].T
                slot = np.searchsorted(first_rank, rank[own], "right") - 1
                sequence[own] = first_sequence[slot] + rank[own] - first_rank[slot]
                offset[own] = offsets[slot]
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_sequences(read_table(spark, folder, "documents"), path)
