"""MinHash near duplicates, the dataset manifest and ranked search against plain restatements."""

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from medledger.llm import merkle, minhash, ranked_search
from tests.llm.samples import SCHEMA, TEXTS, by_id, documents, sentence


def grams(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def smallest_linked(texts, n, percent):
    sets = {i: grams(text, n) for i, text in texts.items()}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(spark):
    texts = TEXTS | {20: sentence(2, 110), 21: "Word", 22: "one two", 23: "ONE  two"}
    got = by_id(minhash.near_duplicates(documents(spark, texts), n=2, percent=80))
    assert {i: tuple(r)[1:] for i, r in got.items()} == smallest_linked(texts, 2, 80)


def test_groups_that_share_frequent_words_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 8)
    monkeypatch.setattr(minhash, "LIST_BLOCK", 6)
    base = sentence(9, 40).split()
    # Each text is like its neighbours only, so no single member is linked with all others.
    texts = {i: " ".join(base[:i] + [f"edit{k}" for k in range(i)] + base[i:]) for i in range(1, 25)}
    texts |= {i: " ".join(base[:30] + sentence(i, 60).split()) for i in range(40, 60)}
    got = by_id(minhash.near_duplicates(documents(spark, texts), n=2, percent=80))
    assert {i: tuple(r)[1:] for i, r in got.items()} == smallest_linked(texts, 2, 80)


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    text, other = sentence(2, 60), sentence(3, 60)
    rows = [(7, text), (7, text), (9, text + " end"), (None, text), (None, other), (3, other + " end"), (None, None), (4, "")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    got = Counter((r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(docs, n=2).collect())
    assert got == Counter({(7, 7, True): 2, (9, 7, False): 1, (None, 7, False): 1, (None, 3, False): 1,
                           (3, 3, True): 1, (None, None, True): 1, (4, 4, True): 1})


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            other = nodes[at[k] ^ 1] if at[k] ^ 1 < len(nodes) else ""
            path.append((other, "") if at[k] % 2 else ("", other))
            at[k] //= 2
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def manifest(docs):
    leaf = merkle.digest(*map(merkle.field, (F.col("doc_id"), F.col("text"))))
    return merkle.manifest(docs, leaf, F.col("lang"), F.col("doc_id"), {"doc_id": F.col("doc_id")})


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 1 << levels)
    rows = [(i, text, lang) for k, lang in enumerate([None, "", "de", "é", "en"]) for i, text in
            ((100 * k + i, text) for i, text in list(TEXTS.items())[:k * 3 + 1])]
    rows += [(None, "no id", "de"), (201, TEXTS[1], "de"), (201, "same id", "de")]
    got = manifest(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = got.withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    leaf = {row: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:2])) for row in rows}
    langs = sorted({row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode()))
    expected, subroots = [], []
    for lang in langs:
        own = sorted((row for row in rows if row[2] == lang), key=lambda row: (row[0] is not None, row[0] or 0, leaf[row]))
        subroot, paths = plain_tree([leaf[row] for row in own])
        subroots.append(subroot)
        expected += [(row[0], leaf[row], subroot, path, len(subroots) - 1) for row, path in zip(own, paths)]
    root, tops = plain_tree(subroots)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path], r.folded) for r in got) == sorted(
        (str(i), leaf, subroot, root, path + tops[k], root) for i, leaf, subroot, path, k in expected)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    got = manifest(documents(spark)).withColumn("folded", merkle.folded(
        F.when(F.col("doc_id") == 7, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf")), F.col("path")))
    assert {r.doc_id for r in got.collect() if r.folded != r.root} == {7}


def plain_search(rows, queries, k):
    def terms(text):
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    docs = [(i, found, sum(found.values())) for i, found in ((i, terms(text)) for i, text in rows) if found]
    n, total = len(docs), sum(size for _, _, size in docs)
    holders = Counter(term for _, found, _ in docs for term in found)
    out = []
    for query, text in queries:
        scores = []
        for i, found, size in docs:
            damping = 75 + 25 * size * n // total
            scores.append((-sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                                * (10 ** 9 * found[t] // (1000 * found[t] + 12 * damping))
                                for t, times in terms(text).items() if found[t]), i is None, i or 0, i))
        out += [(query, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("stride,postings,short,chars", [(4096, 2_000_000, 64, 1 << 23), (7, 300, 3, 200)])
def test_search_equals_scoring_every_document(spark, monkeypatch, stride, postings, short, chars):
    for name, value in (("STRIDE", stride), ("PART_POSTINGS", postings), ("SHORT", short), ("QUERY_CHARS", chars)):
        monkeypatch.setattr(ranked_search, name, value)
    rows = list(TEXTS.items()) + [(100 + i, sentence(i, 5 + i % 40)) for i in range(150)]
    rows += [(120, sentence(20, 25)), (None, sentence(20, 25)), (300, "Straße_Straße été-ÉTÉ")]
    queries = [(1, sentence(20, 12)), (1, "word"), (2, None), (3, "!?"), (None, "STRAßE été here"), (4, sentence(2, 120)),
               (5, "river3 river3 stone4 unheard"), (6, " ".join(sentence(i, 30) for i in range(9)))]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    items = spark.createDataFrame([(i, t, 5) for i, t in queries], "item_id long, text string, rank int")
    got = sorted(map(tuple, ranked_search.search(docs, items, k=10).collect()), key=repr)
    assert got == plain_search(rows, queries, 10)


def test_tables_without_rows(spark):
    empty, items = documents(spark, {}), spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert minhash.near_duplicates(empty).count() == 0 and manifest(empty).count() == 0
    assert ranked_search.search(empty, items).count() == 0
    assert ranked_search.search(documents(spark), items.limit(0)).count() == 0
