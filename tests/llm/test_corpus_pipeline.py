"""The pipeline's stages on small made-up documents with odd rows and clashing column names."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id int, id string, doc string, times int, n long, carried int, first string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    words = {"xx": [f"{a}{b}" for a in ("ber", "lo", "mi") for b in ("ren", "ta", "no")], "yy": [f"{a}{b}" for a in ("zu", "ki", "wo") for b in ("ka", "zi", "shi")]}
    texts = [(" ".join(rng.choice(words[lang]) for _ in range(60)) + "\nShared by many.", lang) for lang in ("xx", "yy") for _ in range(20)]
    texts += [texts[0], (texts[1][0] + " lota", "xx"), (None, None), ("", "xx"), ("12 34", None), ("ÞÐ ßþð ŋæ " * 40, None)]
    return spark.createDataFrame([(i, text, lang, "ab"[i % 2], len(text or ""), 1, "x", "y", 2, 3, 4, "z") for i, (text, lang) in enumerate(texts)], SCHEMA)


def test_stages_keep_columns_and_act_on_their_input(spark, docs):
    kept = pipeline.known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(42))
    lines = pipeline.without_shared_lines(spark, kept, "")
    rows = lines.collect()
    assert lines.columns == docs.columns and len(rows) == 42
    assert all(("Shared" in r.text) == (r.doc_id == 41) and r.n_chars == len(r.text) for r in rows)
    single = pipeline.one_of_each_group(spark, lines, "")
    assert single.columns == docs.columns and {r.doc_id for r in single.collect()} == set(range(40))
    mixed = pipeline.mixed_sources(spark, single, "")
    times = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and set(times) <= set(range(40)) and max(times.values()) == 2
    ids = pipeline.token_ids(spark, mixed, "").collect()
    assert Counter(r.doc_id for r in ids) == times and all(r.ids for r in ids)


def test_without_labels_all_documents_stay(spark, docs):
    unlabelled = docs.selectExpr(*[f"CAST(NULL AS STRING) AS {c}" if c == "lang" else c for c in docs.columns])
    assert pipeline.known_languages(spark, unlabelled, "").count() == docs.count()


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
