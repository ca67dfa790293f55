"""Merkle proofs, shared lines and whitened embeddings against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioguard.llm import embedding_whitening, exact_spectrum, jobs, line_dedup, merkle_tree


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row, text) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root over ``leaves`` and the digests left and right of each leaf's path."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in leaves]
    nodes, under = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for at, members in enumerate(under):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            for i in members:
                proofs[i].append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        under = [sum(under[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain_proofs(rows: list) -> list[tuple]:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"]) for lang in langs]
    trees = [plain_tree([leaf_of(r, r["text"]) for r in group]) for group in groups]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    result = []
    for group, (subroot, proofs), above in zip(groups, trees, upper):
        for row, proof in zip(group, proofs):
            text = row["text"]
            if text is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = text.translate(lower)
            folded = leaf_of(row, text)
            for left, right in proof + above:
                folded = digest(left, folded, right)
            siblings = digest(*(left + right for left, right in proof + above))
            result.append((row["doc_id"], leaf_of(row, row["text"]), subroot, root, siblings, folded, folded == root))
    return result


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_proofs_match_a_plain_tree(spark, sf001, table):
    folder = os.path.join(os.path.dirname(sf001), table)
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = jobs.document_proofs(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted(plain_proofs(rows))
    assert {r.verified for r in got} == {True, False}


@pytest.mark.parametrize("sizes", [[1], [1030, 513, 512, 65, 64, 9, 8, 7, 1, 1]])
def test_trees_of_any_size(spark, tmp_path, sizes):
    rows = [
        {"doc_id": 1000 * g + i, "source": None, "lang": None if g == 0 else f"l{g}", "n_chars": i, "text": "Ä b" * (i % 3)}
        for g, size in enumerate(sizes)
        for i in range(size)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, jobs.document_proofs(spark, str(tmp_path)).collect())) == sorted(plain_proofs(rows))


def test_proofs_of_odd_rows(spark):
    # Repeated rows, NULL ids, very long texts and columns named like the results.
    rows = [(7, "en", "x" * 3_000_000, "a"), (7, "en", "y", "b"), (7, "en", "y", "b"), (None, "en", None, None), (None, None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, tree string, digest string")
    got = merkle_tree.with_proofs(docs, merkle_tree.row_digest("doc_id", "tree", "digest"), keep=("digest", "tree"))
    checked = got.select("row.*", (merkle_tree.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same")).collect()
    assert len(checked) == 5 and all(r.same for r in checked)
    empty = merkle_tree.with_proofs(docs.limit(0), merkle_tree.row_digest("doc_id"))
    assert empty.columns == ["row", "leaf", "subroot", "root", "proof"] and empty.count() == 0


def plain_lines(rows: list[tuple]) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(lower)

    holders: dict[str, set] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        result.append((doc, len(lines), len(lines) - len(kept), digest("\n".join(kept))))
    return sorted(result)


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_shared_lines_match_a_plain_version(spark, sf001, table):
    folder = os.path.join(os.path.dirname(sf001), table)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = jobs.unshared_lines(spark, folder).collect()
    assert sorted(map(tuple, got)) == plain_lines([tuple(r) for r in rows])
    assert sum(r.n_dropped for r in got)


def test_shared_lines_of_odd_texts(spark):
    shared = "Ünïcode läßt grüßen"
    rows = [
        (3, f"  {shared}\t\nshort\n{shared}\n\n"),
        (1, f"{shared.replace('U', 'u')}\nshort\n{shared}"),
        (2, "ÄÄÄÄÄÄÄÄÄ\nten chars!"),
        (5, "ÄÄÄÄÄÄÄÄÄ\nTEN CHARS!\r"),
        (6, None),
        (8, ""),
        (9, "a very long text " * 200_000 + f"\n{shared}"),
        (10, "\n" * 100_000),
    ]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, line string, id string")
    got = line_dedup.drop_shared_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, digest(r.text)) for r in got.collect()) == plain_lines(rows)
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0
    # Rows without an id keep their lines, rows with equal ids lose them together.
    odd = spark.createDataFrame([(None, shared), (None, shared), (4, shared), (4, shared), (5, shared)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_dropped) for r in line_dedup.drop_shared_lines(odd).collect()) == [(0, 0), (0, 0), (4, 0), (4, 0), (5, 1)]


def test_frequent_and_rare_lines_take_different_joins(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_FREQUENT_SHARE", 0.2)
    rows = [(i, f"the same line everywhere\nline number {i // 2} of a pair\nonly in {i} and nowhere else") for i in range(40)]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, digest(r.text)) for r in got) == plain_lines(rows)


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_whitened_embeddings_match_floating_point(spark, sf001, table):
    folder = os.path.join(os.path.dirname(sf001), table)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [r for r in rows if r[1] is not None and all(v is not None and math.isfinite(v) for v in r[1])]
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float64)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    got = jobs.whitened_embeddings(spark, folder).toPandas()
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    deviation = dict(zip([r[0] for r in rows], ((n * x - sums) ** 2).sum(axis=1).tolist()))
    assert all(deviation[i] == d for i, d in zip(got["vec_id"], got["deviation"]))
    for k in range(8):
        part = got[got["component"] == k + 1].sort_values(["vec_id", "whitened"])
        plain = (x - x.mean(axis=0)) @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        ids = np.array([r[0] for r in rows])
        if len(set(ids)) == n:
            plain = plain[np.argsort(ids)]
            assert min(np.abs(part["whitened"] - plain).max(), np.abs(part["whitened"] + plain).max()) < 1e-6
        assert np.allclose(part["explained"], values[-1 - k] / values.sum(), rtol=1e-9)


def test_whitening_of_odd_vectors(spark):
    rows = [
        (1, [1.0, 2.0, 0.5]),
        (1, [1.0, 2.0, 0.5]),
        (2, [0.0, -3.0, 0.5]),
        (None, [0.25, 0.0, 0.5]),
        (3, [float("nan"), 0.0, 1.0]),
        (4, [float("inf"), 0.0, 1.0]),
        (5, [None, 0.0, 1.0]),
        (6, None),
        (7, []),
        (8, [1.0]),
    ]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, vector int")
    fitted = embedding_whitening.fit_whitening(vectors)
    assert fitted.n == 4 and len(fitted.variances) == 2  # the third entry never varies
    assert embedding_whitening.identity_error(vectors, fitted) < 1e-9
    got = embedding_whitening.whiten(vectors, fitted).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2)]
    for none in (vectors.limit(0), vectors.where("vec_id = 2")):
        fitted = embedding_whitening.fit_whitening(none)
        assert embedding_whitening.whiten(none, fitted).count() == 0 and embedding_whitening.identity_error(none, fitted) == 0


def test_whitening_is_exact_for_large_entries(spark):
    values = [(i, [1e6 * (i % 7), float(i)]) for i in range(50)]
    n, sums, products = embedding_whitening._moments(spark.createDataFrame(values, "vec_id long, vector array<double>"))
    x = [[math.floor(1024 * v) for v in row] for _, row in values]
    assert (n, list(sums)) == (50, [sum(r[0] for r in x), sum(r[1] for r in x)])
    assert products[0, 0] == sum(r[0] ** 2 for r in x) and products[0, 1] == sum(r[0] * r[1] for r in x)


def test_characteristic_polynomial_and_repeated_roots():
    r = np.random.default_rng(3)
    factor = r.integers(-50, 50, (9, 6)).astype(object)
    matrix = factor.T @ factor * 10**12
    coefficients = exact_spectrum.characteristic_polynomial(matrix)
    assert np.allclose(np.array(coefficients, float), np.poly(matrix.astype(float)), rtol=1e-9)
    shares, axes = exact_spectrum.leading_components(np.diag([3, 3, 3, 1, 0]).astype(object), 8)
    assert np.allclose(shares, [0.3, 0.3, 0.3, 0.1]) and np.allclose(axes @ axes.T, np.eye(4), atol=1e-15)
