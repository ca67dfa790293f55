"""Corpus jobs over a folder of tables ``documents``, ``pages``, ``labels``,
``benchmark`` and ``embeddings``: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioguard.llm import (
    attention_quality,
    decontaminate,
    embedding_whitening,
    html_text,
    license_scan,
    line_dedup,
    merkle_tree,
    near_copies,
    quality_rules,
    secret_scan,
    source_mixing,
    token_counts,
    token_files,
)
from helioguard.session import work_dir
from helioguard.sources.tables import load_table


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(load_table(spark, sf_dir, "pages"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items, from which
    items, and whether that makes it contaminated."""
    matches = F.col("benchmark_matches")
    documents = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_matches(documents, load_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        matches["n_words"].alias("n_words"),
        decontaminate.hit_words(matches).alias("n_hit"),
        F.size(matches["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(matches["items"], ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(matches).alias("contaminated"),
        matches["longest_match"].alias("longest_match"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document from a model that learns which
    passages decide a document's label."""
    documents = load_table(spark, sf_dir, "documents")
    model = attention_quality.fit_attention_model(documents, load_table(spark, sf_dir, "labels"))
    return attention_quality.score_quality(documents, model)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts behind the quality rules and their verdict for every document."""
    documents = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality_rules.fit_ngram_model(documents, load_table(spark, sf_dir, "labels"))
    return quality_rules.with_quality(documents, model).select("doc_id", "quality_rules.*")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials, keys and other random strings in every document."""
    return secret_scan.span_digests(secret_scan.find_secrets(load_table(spark, sf_dir, "documents")))


def token_set(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Encode ``documents`` into a new token set in the shared work folder and
    describe every document from its files. The tokenizer is the byte-level
    one in the folder that TOKENIZER_DIR names."""
    folder = work_dir(spark, "token_set")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_files.write_tokens(documents, folder, tokenizer)
    return token_files.document_digests(manifest, folder, documents.schema["doc_id"].dataType)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return token_set(spark, load_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every copy of a document in the mix of sources, with its place in it."""
    documents = load_table(spark, sf_dir, "documents")
    plan = source_mixing.source_plan(documents)
    return source_mixing.mix_sources(documents.select("doc_id", "source"), plan).select("doc_id", "source", "mix.*")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names, and where."""
    return license_scan.find_licenses(load_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unigram token count of every document, with the 32,000-piece vocabulary
    in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(load_table(spark, sf_dir, "documents"), vocabulary)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copies.near_copy_classes(load_table(spark, sf_dir, "documents")).select("doc_id", "class_id")


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree of the corpus, and whether its
    proof accepts a received copy. To show that the proofs notice a change, the
    copy of every third document has its capital letters in lower case."""
    documents = load_table(spark, sf_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    columns = ("doc_id", "source", "lang", "n_chars")
    leaf = merkle_tree.row_digest(*columns, "text")
    received = F.when(changed, merkle_tree.row_digest(*columns, small))
    proofs = merkle_tree.with_proofs(documents.withColumn("received", received), leaf, keep=("received",))
    folded = merkle_tree.folded_root(F.coalesce("row.received", "leaf"), F.col("proof"))
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root", merkle_tree.siblings_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def unshared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines it shares with earlier ones."""
    kept = line_dedup.drop_shared_lines(load_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main components of every embedding, uncorrelated and of unit variance."""
    vectors = load_table(spark, sf_dir, "embeddings")
    fitted = embedding_whitening.fit_whitening(vectors)
    error = embedding_whitening.identity_error(vectors, fitted)
    return embedding_whitening.whiten(vectors, fitted).withColumn("identity_error", F.lit(error))
