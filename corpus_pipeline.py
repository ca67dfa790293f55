"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; all
but the last return documents with the columns they came with. ``run`` writes
every stage's result as Parquet in the shared work folder and reads it back
for the next one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioguard.llm import decontaminate, jobs, near_copies, quality_rules, source_mixing
from helioguard.llm.columns import free_name
from helioguard.session import work_dir
from helioguard.sources.tables import load_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality_rules.fit_ngram_model(docs, load_table(spark, sf_dir, "labels"))
    verdict = free_name(docs, "quality_rules")
    return quality_rules.with_quality(docs, model, out_col=verdict).filter(F.col(verdict)["kept"]).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark items have not leaked into."""
    matches = free_name(docs, "benchmark_matches")
    found = decontaminate.with_matches(docs, load_table(spark, sf_dir, "benchmark"), out_col=matches)
    return found.filter(~decontaminate.is_contaminated(F.col(matches))).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources more often."""
    return source_mixing.mix_sources(docs, source_mixing.source_plan(docs), out_col=free_name(docs, "mix")).select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the new token files."""
    return jobs.token_set(spark, docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_copy),
    ("benchmark texts", drop_benchmark_texts),
    ("source mix", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the result of the last one."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
