"""Operators over whole corpora: near copies, source mixing, the pipeline."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from helioguard.llm import jobs, license_scan, near_copies, secret_scan, source_mixing


def test_signatures_estimate_weighted_similarity():
    r = np.random.default_rng(0)
    errors = []
    for _ in range(100):
        elements = r.integers(0, 2**63, 40).astype(np.uint64)
        a, b = r.random(40) * 3 + 0.01, r.random(40) * 3 + 0.01
        same = near_copies.dart_signature(elements, a) == near_copies.dart_signature(elements, b)
        errors.append(same.mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.02


def test_signatures_refuse_fewer_pairs_than_the_bands():
    p = near_copies.SIMILAR
    missed = (1 - p**near_copies.ROWS) ** near_copies.BANDS
    for n in (near_copies.COORDINATES, near_copies.FINE):
        refused = sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(math.ceil(near_copies.least_agreement(n))))
        assert refused < missed / 5
        missed += refused
    assert missed < 1 / 270_000


def test_near_copies_match_brute_force(spark):
    r = np.random.default_rng(1)
    texts: list[str | None] = []
    for _ in range(12):
        base = [f"w{x}" for x in r.integers(0, 5000, 150)]
        texts += [" ".join(base)] * 2
        for edits in (1, 2, 3, 4, 6, 9):
            copy = list(base)
            for at in r.integers(0, 150, edits):
                copy[at] = "edited"
            texts.append(" ".join(copy))
    texts += [None, "", None, "one two", "one two"]
    ids: list[int | None] = [*r.permutation(len(texts)).tolist()]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    sets = [near_copies.shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if common and common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
                old, new = root[a], root[b]
                root = [new if x == old else x for x in root]
    name = {x: min(i for i, y in zip(ids, root) if y == x) for x in root}
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert got == {i: name[x] for i, x in zip(ids, root)}
    kept = near_copies.drop_near_copies(docs.union(docs.filter("text is not null")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(name.values()))


def test_mix_reaches_its_weights(spark):
    rows = [(i, "a" if i < 600 else "b" if i < 700 else None, "w " * (1 + i % 7)) for i in range(720)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = source_mixing.source_plan(docs, target_entropy=0.9, most_repeats=4)
    weights = [r.weight for r in plan.collect()]
    entropy = -sum(w * np.log(w) for w in weights) / np.log(3)
    passes = max(r.passes for r in plan.collect())
    assert abs(sum(weights) - 1) < 1e-9 and passes <= 4.001 and (entropy >= 0.9 or passes > 3.99)
    mixed = source_mixing.mix_sources(docs, plan)
    assert mixed.select("doc_id").distinct().count() == 720
    tokens = {r.source: (r.t, r.w) for r in mixed.groupBy("source").agg(F.sum(source_mixing.count_words("text")).alias("t"), F.first("mix.weight").alias("w")).collect()}
    total = sum(t for t, _ in tokens.values())
    assert all(abs(t / total - w) < 0.01 for t, w in tokens.values())


def test_mix_counts_text_without_spaces(spark):
    texts = [("a", "one two, three"), ("b", "漢字かな"), ("c", "ภาษา word 漢𠀀 x"), ("d", "한국어 слово é"), ("e", " \n"), ("f", None)]
    docs = spark.createDataFrame(texts, "source string, text string")
    counts = {r.source: r.n for r in docs.select("source", source_mixing.count_words("text").alias("n")).collect()}
    assert counts == {"a": 3, "b": 4, "c": 8, "d": 3, "e": 0, "f": 0}
    # Two sources of equal size, one of them in a script without spaces.
    rows = [(i, "spaced" if i % 2 else "unspaced", "word " * 50 if i % 2 else "漢" * 50) for i in range(40)]
    plan = source_mixing.source_plan(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert [(r.weight, r.passes) for r in plan.collect()] == [(0.5, 1.0)] * 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert near_copies.drop_near_copies(docs).count() == 0
    assert source_mixing.mix_sources(docs, source_mixing.source_plan(docs)).count() == 0
    assert license_scan.find_licenses(docs).count() == secret_scan.find_secrets(docs).count() == 0
    assert jobs.token_set(spark, docs).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pipeline(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    result = corpus_pipeline.run(spark, tables)
    rows = sorted(map(tuple, result.select("start", "n_tokens", "doc_id").collect()))
    assert rows and [r[0] for r in rows] == np.cumsum([0, *(r[1] for r in rows[:-1])]).tolist()
    ids = [r[2] for r in rows if r[2] is not None]
    assert ids == sorted(ids)


def test_stages_keep_columns_of_any_name(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ("_id", "_key", "kept", "quality_rules", "benchmark_matches", "mix", "Mix_", "id", "plan_of_source")
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        rows = kept.select("doc_id", *names).distinct().collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
