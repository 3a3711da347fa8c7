"""The best matching documents for each of a set of queries, by weighted terms.

Every task indexes the documents it reads, part by part, and runs all queries over each part.  A query's short
lists are added up first; their sums then act as one more list with a known highest score.  From there on the
lists are followed document by document: only documents of lists that can still lift one into the best are
looked at, and in the other lists the search skips ahead to them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medledger.llm.corpus import bound_batches, map_texts, read_table, saved

QUERY_CHARS = 1 << 23  # text of the queries that are searched at once
PART_POSTINGS = 2_000_000  # postings that a task indexes at once
SHORT = 64  # a list is short if it holds fewer than one in so many documents of the part
STRIDE = 4096  # documents between two looks at the score to beat
NO_ID = np.iinfo(np.int64).max  # stands for a null id, which therefore loses every tie

# Letters, digits and all bytes beyond ASCII make up terms; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


class Part:
    """Postings of some documents, sorted by term and document, each with its share of a score before weighting."""

    def __init__(self, ids: np.ndarray, damping: np.ndarray, sizes: np.ndarray, found: np.ndarray, times: np.ndarray):
        self.ids = ids
        doc = np.repeat(np.arange(len(ids), dtype=np.int64), sizes)
        order = np.argsort(found, kind="stable")
        self.docs, times = doc[order], times[order].astype(np.int64)
        self.shares = 1_000_000_000 * times // (1000 * times + 12 * damping[self.docs])
        self.terms, self.starts = np.unique(found[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))
        self.highest = np.maximum.reduceat(self.shares, self.starts) if len(order) else np.empty(0, np.int64)

    def lists(self, wanted: np.ndarray, weights: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(highest score, documents, scores) for the query's long lists and for the sum of its short ones."""
        at = np.searchsorted(self.terms, wanted)
        present = at < len(self.terms)
        present[present] = self.terms[at[present]] == wanted[present]
        long, short = [], []
        for i, weight in zip(at[present], weights[present]):
            part = slice(self.starts[i], self.ends[i])
            entry = (int(self.highest[i] * weight), self.docs[part], self.shares[part] * weight)
            (long if len(entry[1]) * SHORT >= len(self.ids) else short).append(entry)
        if short:
            docs, place = np.unique(np.concatenate([d for _, d, _ in short]), return_inverse=True)
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, place, np.concatenate([s for _, _, s in short]))
            long.append((int(sums.max()), docs, sums))
        return sorted(long, key=lambda entry: entry[0])


def best(part: Part, wanted: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray):
    """The k best of the part and of the given (scores, ids): highest score first, then smallest id."""
    lists = part.lists(wanted, weights)
    bounds = np.cumsum([highest for highest, _, _ in lists])
    for start in range(0, len(part.ids), STRIDE):
        least = max(int(scores[-1]), 1) if len(scores) == k else 1
        # Documents found in none but the first ``skipped`` lists cannot reach the score to beat.
        skipped = int(np.searchsorted(bounds, least))
        if skipped == len(lists):
            break
        sums = np.zeros(min(STRIDE, len(part.ids) - start), np.int64)
        for _, docs, values in lists[skipped:]:
            a, b = np.searchsorted(docs, (start, start + len(sums)))
            sums[docs[a:b] - start] += values[a:b]
        found = np.flatnonzero(sums)
        sums = sums[found]
        for i in range(skipped - 1, -1, -1):
            open_ = sums + bounds[i] >= least
            found, sums = found[open_], sums[open_]
            if not len(found):
                break
            _, docs, values = lists[i]
            at = np.minimum(np.searchsorted(docs, found + start), len(docs) - 1)
            sums = sums + np.where(docs[at] == found + start, values[at], 0)
        good = sums >= least
        if good.any():
            scores = np.concatenate([scores, sums[good]])
            ids = np.concatenate([ids, part.ids[found[good] + start]])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
    return scores, ids


def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    """The task's documents, gathered until a part is full."""
    waiting, postings = [], 0

    def joined() -> Part:
        table = pa.Table.from_batches(waiting).combine_chunks()
        found, times = (pa.chunked_array(table[c].chunks).combine_chunks() for c in ("terms", "times"))
        return Part(table["doc_id"].fill_null(NO_ID).to_numpy(), table["damping"].to_numpy(),
                    found.value_lengths().to_numpy(), found.flatten().to_numpy(), times.flatten().to_numpy())

    for batch in batches:
        waiting.append(batch)
        postings += len(batch.column("terms").flatten())
        if postings >= PART_POSTINGS:
            yield joined()
            waiting, postings = [], 0
    if sum(batch.num_rows for batch in waiting):
        yield joined()


def search_block(docs: DataFrame, queries: list[tuple[int, str]], k: int, id_col: str, text_col: str) -> DataFrame:
    """number, doc_id, score of each query's candidates: the k best of every task."""
    wanted = {number: Counter(terms(text or "")) for number, text in queries}
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}

    def make():
        def apply(ids, texts):
            out = {"doc_id": ids, "n": [], "terms": [], "times": []}
            for text in texts:
                words = terms(text)
                counts = Counter(words)
                found = counts.keys() & numbers.keys()
                out["n"].append(len(words))
                out["terms"].append([numbers[term] for term in found])
                out["times"].append([counts[term] for term in found])
            return out
        return apply

    held = saved(map_texts(docs, "doc_id long, n long, terms array<int>, times array<int>", make, id_col, text_col)
                 .where("n > 0"))
    documents, words = held.agg(F.count("*"), F.sum("n")).first()
    holders = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # queries' terms only
    weight = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1)))
              for term, i in numbers.items()}
    plans = {number: (np.array([numbers[t] for t in counts], np.int64),
                      np.array([weight[t] * times for t, times in counts.items()], np.int64))
             for number, counts in wanted.items() if counts}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {number: (np.empty(0, np.int64), np.empty(0, np.int64)) for number in plans}
        for part in parts_of(batches):
            for number, plan in plans.items():
                found[number] = best(part, *plan, k, *found[number])
        for number, (scores, ids) in found.items():
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ids), number)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                ["number", "doc_id", "score"])

    # The longer a document is, the less one more occurrence of a term adds.
    damping = F.expr(f"75 + (25 * n * {documents}L) div {words or 1}L")
    return held.select("doc_id", damping.alias("damping"), "terms", "times").mapInArrow(
        run, "number long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """Per row of ``queries`` its k highest-scoring documents: query id, rank from 1, doc_id, score.

    Terms are runs of ASCII letters and digits and of any characters beyond ASCII, with A-Z in lower case; null
    texts have none.  A rare term weighs more than a frequent one, and repeats in the query count.  Only
    documents with a score above 0 are returned.  Equal scores rank by ascending id, null ids last.  Repeated
    documents and repeated queries are ranked like any others.  Queries are taken in blocks of bounded text, each
    against all documents.
    """
    bound_batches(docs.sparkSession)
    numbered = saved(queries.select(F.col(query_id).alias("item_id"), F.col(query_text).alias("text"))
                     .withColumn("number", F.monotonically_increasing_id()))
    blocks = (numbered.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    found = None
    for block in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "text").collect()
        part = search_block(docs, [tuple(row) for row in rows], k, id_col, text_col)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(numbered.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")


def run_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item the 20 documents that resemble it most."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
