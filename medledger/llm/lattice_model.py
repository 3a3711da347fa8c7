"""Language-model scores of documents, with unseen words spelled in subword pieces.

A word's probability mixes how often it was seen with the probability that a sequence of pieces from an
existing vocabulary spells it.  All its segmentations count: a forward recursion over the lattice of
pieces sums them on the log scale.  The vocabulary's own scores rank the pieces and give the first
weights; expectation steps over the training words then fit the weights to the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import batched
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from medledger.llm.corpus import map_texts, read_table, saved

BLANK = "▁"
SMOOTHING = 0.1
FIT_ROUNDS = 2
# At most so many of the most frequent words are sent to every task; the others meet their counts in a join.
HEAD_WORDS = 1 << 17
UNKNOWN_CHARACTER = log(1e-6)  # then each of its bytes is equally likely
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The pieces of a vocabulary as hashes by length, to find all edges of many words at once."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        scored = sorted(((p.score, p.piece.lower()) for p in model.pieces if p.type == 1), reverse=True)
        self.texts = list(dict.fromkeys(text for _, text in scored if BLANK not in text[1:]))
        # Scores of byte-pair vocabularies are ranks; frequencies fall about as one over the rank.
        first = 1 / np.arange(10, len(self.texts) + 10)
        self.first_weights = np.log(0.8 * first / first.sum())
        self.tables = []
        lengths = np.array([len(text) for text in self.texts])
        for n in range(1, lengths.max() + 1):
            ids = np.flatnonzero(lengths == n)
            codes = np.frombuffer("".join(self.texts[i] for i in ids).encode("utf-32-le"), "<u4").reshape(-1, n)
            hashes = np.zeros(len(ids), np.uint64)
            for column in codes.T:
                hashes = (hashes + column + np.uint64(1)) * HASH_STEP
            order = np.argsort(hashes)
            self.tables.append((hashes[order], ids[order]))

    def lattice(self, words: list[str]) -> Lattice:
        return Lattice(self, words)


class Lattice:
    """Edges of the segmentation lattices of ``words`` (longest first), one node before and after each character."""

    def __init__(self, pieces: Pieces, words: list[str]):
        text = "".join(BLANK + word for word in words)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(self.lengths)
        self.starts = ends - self.lengths + np.arange(len(words))  # first node of each word
        self.nodes = len(codes) + len(words)
        room = np.repeat(ends, self.lengths) - np.arange(len(codes))  # characters up to the word's end
        node = np.arange(len(codes)) + np.repeat(np.arange(len(words)), self.lengths)
        self.edges = np.full((len(pieces.tables) + 1, self.nodes), -1, np.int32)  # by length: piece from this node
        at, hashes = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for n, (known, ids) in enumerate(pieces.tables, 1):
            fits = room[at] >= n
            at, hashes = at[fits], hashes[fits]
            hashes = (hashes + codes[at + n - 1] + np.uint64(1)) * HASH_STEP
            if len(known) and len(at):
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = known[place] == hashes
                self.edges[n, node[at[found]]] = ids[place[found]]
        bytes_of = 1 + (codes >= 0x80).astype(int) + (codes >= 0x800) + (codes >= 0x10000)
        self.spelled = np.full(self.nodes, -np.inf)
        self.spelled[node] = UNKNOWN_CHARACTER - bytes_of * log(256)

    def costs(self, weights: np.ndarray) -> np.ndarray:
        """Log weight of each edge, by length and first node."""
        costs = np.append(weights, -np.inf)[self.edges]
        costs[1] = np.where(self.edges[1] >= 0, costs[1], self.spelled)
        return costs

    def forward(self, costs: np.ndarray) -> np.ndarray:
        """Log probability of all ways to reach each node from its word's first."""
        reach = np.full(self.nodes, -np.inf)
        reach[self.starts] = 0
        for step in range(1, int(self.lengths[0]) + 1):
            at = self.starts[:np.searchsorted(-self.lengths, -step, "right")] + step
            n = np.arange(1, min(step, len(costs) - 1) + 1)[:, None]
            reach[at] = log_sum(reach[at - n] + costs[n, at - n])
        return reach

    def backward(self, costs: np.ndarray) -> np.ndarray:
        """Log probability of all ways from each node to its word's end."""
        leave = np.full(self.nodes, -np.inf)
        ends = self.starts + self.lengths
        leave[ends] = 0
        for step in range(1, int(self.lengths[0]) + 1):
            at = ends[:np.searchsorted(-self.lengths, -step, "right")] - step
            n = np.arange(1, min(step, len(costs) - 1) + 1)[:, None]
            leave[at] = log_sum(leave[at + n] + costs[n, at])
        return leave

    def expected_uses(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used over all segmentations of words seen ``counts`` times."""
        costs = self.costs(weights)
        reach, leave = self.forward(costs), self.backward(costs)
        word_total = np.repeat(log_counts(counts) - reach[self.starts + self.lengths], self.lengths + 1)
        uses = np.zeros(len(weights))
        for n in range(1, len(costs)):
            at = np.flatnonzero(self.edges[n] >= 0)
            share = np.exp(reach[at] + costs[n, at] + leave[at + n] + word_total[at])
            uses += np.bincount(self.edges[n, at], share, len(weights))
        return uses

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Log probability of each word over all segmentations."""
        return self.forward(self.costs(weights))[self.starts + self.lengths]


def log_sum(terms: np.ndarray) -> np.ndarray:
    """Logarithm of each column's sum, of terms on the log scale; every column has a finite one."""
    largest = terms.max(axis=0)
    return largest + np.log(np.exp(terms - largest).sum(axis=0))


def log_counts(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts.astype(float))


@cache
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def tokens_of(text: str) -> list[str]:
    """Words between ASCII white space, with A-Z in lower case."""
    return [word.decode() for word in text.encode().lower().split()]


def held_out(doc_id: object) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def word_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every word of ``docs`` with its count in the training documents, which is 0 for words seen elsewhere only."""
    def make():
        def apply(ids, texts):
            counts: Counter[str] = Counter()
            for doc_id, text in zip(ids, texts):
                words = tokens_of(text)
                counts.update(dict.fromkeys(words, 0) if held_out(doc_id) else words)
            return {"word": list(counts), "count": list(counts.values())}
        return apply

    slices = map_texts(docs, "word string, count long", make, id_col, text_col, rows=5000)
    return slices.groupBy("word").agg(F.sum("count").alias("count"))


def word_slices(batches: Iterator[pa.RecordBatch], size: int = 5000) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words, longest first within a slice, with their counts; a slice holds about ``size`` words of common length."""
    for group in batched(batches, 20):
        table = pa.Table.from_batches(group)
        words, counts = table.column("word").to_pylist(), table.column("count").to_numpy()
        order = np.argsort([-len(word) for word in words], kind="stable")
        for start in range(0, len(words), size):
            part = order[start:start + size]
            yield [words[i] for i in part], counts[part]


def fit_weights(counts: DataFrame, path: str, rounds: int) -> tuple[np.ndarray, float]:
    """Log weights of the pieces, and of a word's end, after ``rounds`` of expectation and normalisation."""
    pieces = load_pieces(path)
    weights, end = pieces.first_weights, log(0.2)
    seen = counts.where("count > 0")
    n_words = seen.agg(F.sum("count")).first()[0]
    if not n_words:
        return weights, end
    broadcast = counts.sparkSession.sparkContext.broadcast
    for _ in range(rounds):
        current = broadcast(weights)

        def expect(batches):
            uses = np.zeros(len(current.value))
            for words, count in word_slices(batches):
                uses += load_pieces(path).lattice(words).expected_uses(current.value, count)
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_pydict({"piece": pa.array(used, pa.int64()), "uses": uses[used]})

        rows = seen.mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses")).toPandas()
        uses = np.full(len(weights), 1e-3)  # no piece becomes impossible
        uses[rows["piece"]] += rows["sum(uses)"]  # one row per piece of the vocabulary at most
        weights = np.log(uses / (uses.sum() + n_words))
        end = log(n_words / (uses.sum() + n_words))
    return weights, end


def document_scores(docs: DataFrame, pieces_path: str, rounds: int = FIT_ROUNDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Documents whose id has a CRC-32 divisible by ten are held out; all others train the model.  A token is
    a word or a document's end.  ``score`` is the model's log10 probability of the text; ``base_score`` is
    that of smoothed word counts.  Null and empty texts have the end only.  Repeated rows are scored each;
    further columns of ``docs`` are ignored.
    """
    counts = saved(word_counts(docs, id_col, text_col))
    total = counts.agg(F.sum("count").alias("n"), F.count_if(F.col("count") > 0).alias("v"),
                       F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice")).first()
    crc = F.crc32(F.col(id_col).cast("string").cast("binary"))
    ends = docs.where(F.coalesce(crc, F.lit(1)) % 10 != 0).count()
    n, v = (total.n or 0) + ends, total.v + (ends > 0)
    log_base = log10(n + SMOOTHING * (v + 1))
    # Absolute discounting: each known word gives up a share of one sighting to the words never seen.
    discount = (total.once or 1) / ((total.once or 1) + 2 * total.twice)
    spelled = discount * total.v / total.n if total.n else 1.0
    weights, end = fit_weights(counts, pieces_path, rounds)
    fitted = docs.sparkSession.sparkContext.broadcast(weights)

    def score_words(batches):
        for words, count in word_slices(batches):
            # Mixed on the log scale, as the probability of a long word is too small for a float.
            by_pieces = load_pieces(pieces_path).lattice(words).totals(fitted.value) + end + log(spelled)
            seen = log_counts(np.maximum(count - discount, 0)) - log(max(total.n or 0, 1))
            score = np.logaddexp(seen, by_pieces) / log(10) + log10(max(n - ends, 1) / max(n, 1))
            yield pa.RecordBatch.from_pydict({"word": words, "count": count, "score": score})

    scored = saved(counts.mapInArrow(score_words, "word string, count long, score double"))
    head_rows = scored.where(F.col("count") >= max(2, n // HEAD_WORDS)).toPandas()  # at most HEAD_WORDS rows
    head = docs.sparkSession.sparkContext.broadcast(
        (dict(zip(head_rows["word"], range(len(head_rows)))),
         np.log10(head_rows["count"].to_numpy() + SMOOTHING), head_rows["score"].to_numpy()))
    end_score = log10(ends / n) if ends else log10(0.5)

    def make():
        number, base, score = head.value

        def apply(ids, texts):
            out = {name: [] for name in ("doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rest")}
            for doc_id, text in zip(ids, texts):
                words = tokens_of(text)
                found = list(map(number.get, words))
                rest = Counter(word for word, i in zip(words, found) if i is None)
                known = np.array([i for i in found if i is not None], np.int64)
                row = (doc_id, held_out(doc_id), len(words) + 1, len(known) + (ends > 0),
                       base[known].sum() + log10(ends + SMOOTHING), score[known].sum() + end_score, list(rest.items()))
                for column, value in zip(out.values(), row):
                    column.append(value)
            return out | {"rest": [[{"word": w, "times": t} for w, t in rest] for rest in out["rest"]]}
        return apply

    id_type = docs.schema[id_col].dataType.simpleString()
    heads = map_texts(docs, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base double, "
                            "score double, rest array<struct<word string, times long>>", make, id_col, text_col).withColumn(
        "row", F.monotonically_increasing_id())
    # A document's first row carries what the head gave.  One without rarer words looks up a word that cannot exist.
    none = F.array(F.struct(F.concat(F.lit("\n"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).alias("word"),
                            F.lit(0).cast("long").alias("times")))
    parts = heads.withColumn("rest", F.when(F.size("rest") > 0, F.col("rest")).otherwise(none)).select(
        "row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", F.posexplode("rest").alias("at", "r"))
    first = F.when(F.col("at") == 0, 1).otherwise(0)
    rare = scored.select(F.col("word").alias("rare"), "count", F.col("score").alias("word_score"))
    times = F.col("r.times")
    joined = parts.join(rare, F.col("r.word") == F.col("rare"), "left").select(
        "row", "doc_id", "held_out", "n_tokens",
        (first * F.col("n_known") + F.when(F.col("count") > 0, times).otherwise(0)).alias("n_known"),
        (first * F.col("base") + times * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("base"),
        (first * F.col("score") + times * F.coalesce("word_score", F.lit(0.0))).alias("score"))
    return joined.groupBy("row", "doc_id", "held_out", "n_tokens").agg(
        F.sum("n_known").alias("n_known"), F.sum("base").alias("base"), F.sum("score").alias("score")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * log_base).alias("base_score"), "score")


def run_document_scores(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return document_scores(read_table(spark, folder, "documents"), path)
