"""Rows that repeat or lack an id, and the whole pipeline, on made-up documents."""

import math

import corpus_pipeline
from medledger.llm import lattice_model, repeated_text
from tests.llm.samples import SCHEMA, SHARED, sentence


def rows_of(spark, rows):
    return spark.createDataFrame([(i, text, "en", None, None) for i, text in rows], SCHEMA)


def test_repeated_text_returns_every_row_once(spark):
    first, other = sentence(1, 40), sentence(2, 40)
    rows = [(1, first), (1, first), (2, first), (None, first), (None, None), (3, other), (3, f"{first} {other}"), (4, other), (5, "")]
    got = sorted(((r.doc_id, r.text) for r in repeated_text.without_repeats(rows_of(spark, rows)).collect()), key=repr)
    kept = [(1, first), (1, first), (2, ""), (None, first), (None, ""), (3, other), (3, f"{first} {other}"), (4, other), (5, "")]
    assert got == sorted(kept, key=repr)


def test_repeated_rows_are_scored_each(spark, tokenizers_dir):
    rows = [(1, sentence(1, 20)), (1, sentence(1, 20)), (2, sentence(2, 20)), (None, "word"), (None, None)]
    got = lattice_model.document_scores(rows_of(spark, rows), f"{tokenizers_dir}/piece_bpe_32k.model", rounds=0).collect()
    assert len(got) == 5
    one, two = (r for r in got if r.doc_id == 1)
    assert one.n_tokens == two.n_tokens == 21 and math.isclose(one.score, two.score)


def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    clean = {i: sentence(i, 120) for i in range(1, 9)}
    texts = clean | {20: clean[1], 21: clean[2].replace(" ", "  "), 22: clean[3] + " end", 23: "too short", 24: None,
                     25: f"{sentence(30, 60)} {SHARED} {sentence(31, 60)}", 26: f"{sentence(32, 60)} {SHARED} {sentence(33, 60)}"}
    docs = spark.createDataFrame([(i, text, "en", "made up", len(text or "")) for i, text in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == set(clean) | {25, 26}
    assert all(left[i].text == text for i, text in clean.items())
    assert SHARED in left[25].text and SHARED not in left[26].text and left[26].n_chars == len(left[26].text)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(left)
