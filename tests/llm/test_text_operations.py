"""Every operation over documents against a plain restatement, on texts with all kinds of oddities."""

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medledger.llm import (exact_dedup, lattice_model, line_templates, ngram_join, packing, quality, repeated_text,
                           sentence_pieces, token_counts)
from medledger.llm.corpus import FREE_SHUFFLES, saved
from medledger.llm.shared_features import shared_features
from tests.llm.samples import LONG, SHARED, TEXTS, by_id, documents, sentence

PLAIN = {i: text or "" for i, text in TEXTS.items()}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def byte_level(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_model(tokenizers_dir):
    return os.path.join(tokenizers_dir, "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, piece_model):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    got = by_id(sentence_pieces.encoded_texts(documents(spark), piece_model))
    digests = by_id(sentence_pieces.encoded_texts(documents(spark), piece_model, digests=True))
    for i, text in PLAIN.items():
        ids = library.encode(text)
        assert (got[i].n_tokens, got[i].ids, got[i].decoded) == (len(ids), ids, library.decode(ids)), i
        assert digests[i].ids_sha256 == sha(",".join(map(str, ids)))


def test_token_counts_equal_the_library(spark, byte_level):
    library = Tokenizer.from_file(byte_level)
    got = by_id(token_counts.token_counts(documents(spark), byte_level, limit=100))
    for i, text in PLAIN.items():
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(got[i]) == (i, len(text.encode()), n, n > 100)


def test_packing_places_every_token_once(spark, byte_level):
    library, capacity = Tokenizer.from_file(byte_level), 512
    rows = packing.packed_sequences(documents(spark), byte_level, capacity).collect()
    taken = Counter()
    for i, text in PLAIN.items():
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) == len(ids) and all(r.length == capacity for r in own[1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for r in rows:
        taken[r.sequence_id] += r.length
        assert r.offset == sum(o.length for o in rows if o.sequence_id == r.sequence_id and o.offset < r.offset)
    assert max(taken.values()) <= capacity and len(taken) <= math.ceil(sum(taken.values()) / capacity) + 1


def test_fitted_layout_wastes_almost_nothing():
    histogram = np.random.default_rng(5).poisson(40, 257)
    histogram[0] = 0
    layout = packing.plan_layout(histogram, 256)
    used = Counter()
    for lengths, times in layout:
        assert sum(lengths) <= 256
        used.update({v: times * lengths.count(v) for v in set(lengths)})
    assert [used[v] for v in range(257)] == histogram.tolist()
    assert sum(times for _, times in layout) <= 1.01 * (histogram * np.arange(257)).sum() / 256 + 1


def test_exact_duplicates(spark):
    groups = {}
    for i, text in PLAIN.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(i)
    got = by_id(exact_dedup.duplicate_groups(documents(spark)))
    for own in groups.values():
        for i in own:
            assert tuple(got[i]) == (i, min(own), len(own), i == min(own))


def test_linked_documents_equal_all_pairs(spark):
    def grams(text):
        words = text.encode().lower().split()
        return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = {i: grams(text) for i, text in PLAIN.items()}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = by_id(ngram_join.linked_documents(documents(spark), n=4, percent=85))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), label[i]) for i in sets}


def test_heads_of_linked_sets_have_hashes_in_common():
    rng = np.random.default_rng(1)
    for size in [*range(1, 60), 300, 1000]:
        for percent in (80, 85):
            hashes = rng.permutation(np.arange(2 * size, dtype=np.uint64))
            for extra in range(size // 4 + 1):  # the smaller set, and one with further members
                changed = max(0, (100 * size - percent * (size + extra)) // (100 + percent))
                a, b = np.sort(hashes[:size]), np.sort(hashes[changed:size + extra])
                if 100 * (size - changed) < percent * (size + extra):
                    continue
                common = len(np.intersect1d(ngram_join.head(a, percent), ngram_join.head(b, percent)))
                assert common >= 1 + max(ngram_join.least_common(len(s), percent) for s in (a, b)) // 10


def test_few_documents_send_whole_sets(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(ngram_join, "shared_features", lambda docs, features, total, *columns: sent.append(
        (docs.count(), len(features(LONG)[1]))) or shared_features(docs, features, total, *columns))
    texts = {i: sentence(i, 200) for i in range(2, 40)} | {50: LONG, 51: LONG + " and more"}
    got = by_id(ngram_join.linked_documents(documents(spark, texts), n=4, percent=85))
    assert {i for i, r in got.items() if r.component_id != i} == {51}
    (every, head), (likely, whole) = sent
    assert (every, likely) == (40, 2) and head < 0.3 * whole


def test_saved_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before, setting = shuffle_files(), spark.conf.get(FREE_SHUFFLES)
    counted = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    result = saved(counted)
    for _ in range(50):  # files are deleted in the background
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before and spark.conf.get(FREE_SHUFFLES) == setting
    assert result.count() == 7


def test_large_group_of_near_copies_is_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    base = sentence(9, 200).split()
    texts = {i: " ".join(base[:i * 3] + [f"edit{i}"] + base[i * 3 + 1:]) for i in range(1, 40)} | {99: sentence(10, 50)}
    got = by_id(ngram_join.linked_documents(documents(spark, texts), n=4, percent=85))
    assert {r.component_id for i, r in got.items() if i < 99} == {1} and got[99].component_id == 99


def test_repeated_text_equals_a_scan_of_all_windows(spark):
    first = {}
    for i, text in sorted(PLAIN.items()):
        data = text.encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], i)
    got = by_id(repeated_text.without_repeats(documents(spark), digests=True))
    for i, text in PLAIN.items():
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 49):
            gone[k:k + 50] |= first[data[k:k + 50]] < i
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if data else 0
        assert tuple(got[i]) == (i, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()), i


def test_quality_counts_and_base_rules(spark):
    labels = spark.createDataFrame([(1, 1), (5, None)], "doc_id long, quality int")
    got = by_id(quality.quality_verdicts(documents(spark), labels))
    for i, text in PLAIN.items():
        words = WORD.findall(text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + d for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for d in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert tuple(got[i])[1:8] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                      len(lines) - len(set(lines)), len(repeated), failed, not failed), i


def test_cutoffs_reject_bad_documents_and_spare_good_ones(spark):
    texts = {i: sentence(i, 30) for i in range(2400)} | {i: sentence(i, 30).replace(" ", " ### ") for i in range(2400, 2700)}
    labels = spark.createDataFrame([(i, int(i < 2400)) for i in texts if i % 2], "doc_id long, quality int")
    got = by_id(quality.quality_verdicts(documents(spark, texts), labels))
    known = [i for i in texts if i % 5]  # the others have no language and too few labels
    assert all(got[i].kept == (i < 2400) for i in known)


def test_binomial_bound_is_exact(spark):
    from pyspark.sql import functions as F

    n, p = 300, 0.05
    rows = spark.range(0, 12).select(F.exp(quality.log_binomial_tail(F.col("id"), F.lit(n).cast("long"), p)).alias("t")).collect()
    exact = np.cumsum([math.comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(12)])
    assert np.allclose([r.t for r in rows], exact, rtol=1e-9)


def test_recurring_templates_go_and_other_lines_stay(spark):
    texts = {i: f"{sentence(i, 12)}\nPrinted on page {i} of the harbour report\n\n{sentence(i + 50, 9)}" for i in range(20)}
    texts |= {20: None, 21: "", 22: "Printed on paper"}
    got = by_id(line_templates.without_templates(documents(spark, texts), min_docs=10))
    for i in range(20):
        assert got[i].text == f"{sentence(i, 12)}\n\n{sentence(i + 50, 9)}" and got[i].n_dropped == 1
    assert [got[i].text for i in (20, 21, 22)] == ["", "", "Printed on paper"]


def test_templates_of_one_shape_go_each(spark):
    houses = ["Alpha Press", "Beta House", "Gamma Books"]
    texts = {i: f"All rights reserved by {houses[i % 3]}\n{sentence(i, 9)}" for i in range(36)}
    texts |= {i: f"All rights reserved by {sentence(i, 2)}" for i in range(36, 200)}
    texts |= {i: f"{sentence(i, 1)} wrote this for the harbour office" for i in range(200, 215)}
    texts[215] = "\n".join(f"Only one document has line {sentence(i, 1)}" for i in range(30))
    got = by_id(line_templates.without_templates(documents(spark, texts), min_docs=10))
    assert all(got[i].text == sentence(i, 9) for i in range(36))
    assert all(got[i].text == "" for i in range(200, 215)) and got[215].n_dropped == 0


def test_variable_fields_are_no_disagreement(spark):
    lines = ["Page {i}", "Updated 2021-03-{i} 10:{i}", "Posted by {name} on 2021-03-{i} at 10:{i}"]
    texts = {i: "\n".join(lines).format(i=i, name="N" + "abcdefghijkl"[i - 10]) + f"\n{i} {i + 1}" for i in range(10, 22)}
    texts[30] = "\n".join(f"Chapter {i}" for i in range(30))
    got = by_id(line_templates.without_templates(documents(spark, texts), min_docs=10))
    assert all(got[i].text == f"{i} {i + 1}" for i in range(10, 22)) and got[30].n_dropped == 0


def test_scores_follow_the_counts_and_sum_all_segmentations(spark, piece_model):
    got = by_id(lattice_model.document_scores(documents(spark), piece_model))
    tokens = {i: text.encode().lower().split() + [None] for i, text in PLAIN.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in PLAIN}
    counts = Counter(t for i, own in tokens.items() if not held[i] for t in own)
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (held[i], len(own), n)
        assert got[i].n_known == sum(counts[t] > 0 for t in own) and math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0
    pieces = lattice_model.load_pieces(piece_model)
    weights = dict(zip(pieces.texts, pieces.first_weights))

    def total(text):
        return 1.0 if not text else sum(math.exp(weights[text[:k]]) * total(text[k:])
                                        for k in range(1, len(text) + 1) if text[:k] in weights)

    words = ["harbour", "tion", "a"]
    expected = [math.log(total("▁" + word)) for word in words]
    assert np.allclose(pieces.lattice(words).totals(pieces.first_weights), expected)


def test_long_unseen_words_keep_their_probability(spark, piece_model):
    short, long = [i for i in range(100) if lattice_model.held_out(i)][:2]
    words = {short: "harbour", long: "harbour" * 100}
    got = by_id(lattice_model.document_scores(documents(spark, {200 + i: "some other words" for i in range(5)} | words),
                                              piece_model, rounds=0))
    pieces = lattice_model.load_pieces(piece_model)
    low, high = pieces.lattice([words[long], words[short]]).totals(pieces.first_weights) / math.log(10)
    assert low < -400 and math.isclose(got[long].score - got[short].score, low - high, rel_tol=1e-9)


def test_empty_table(spark, byte_level, piece_model):
    empty = documents(spark, {})
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (sentence_pieces.encoded_texts(empty, piece_model), token_counts.token_counts(empty, byte_level),
                   packing.packed_sequences(empty, byte_level), exact_dedup.duplicate_groups(empty),
                   ngram_join.linked_documents(empty), repeated_text.without_repeats(empty),
                   quality.quality_verdicts(empty, labels), line_templates.without_templates(empty),
                   lattice_model.document_scores(empty, piece_model)):
        assert result.count() == 0


def test_shared_notice_is_cut_from_the_later_document(spark):
    got = by_id(repeated_text.without_repeats(documents(spark)))
    assert SHARED in got[10].text and SHARED not in got[11].text and got[11].text.strip() == sentence(4, 60)
