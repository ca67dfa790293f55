"""Mix the sources of a corpus to tempered weights.

A source's weight is its share of all tokens to the power of an exponent
between 0 (equal weights) and 1 (natural weights). The exponent is bisected:
the largest one whose weights reach a target entropy, unless a small source
would then be repeated more often than allowed. Each source is realised as
blocks: whole permutations of its documents, and a last one cut off when the
source's token budget is spent. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from helioguard.llm.columns import free_name
from helioguard.llm.words import UNSPACED
from helioguard.operators.joins import small_side
from helioguard.session import reliable_checkpoint

# Least entropy of the weights, as a share of that of equal weights.
TARGET_ENTROPY = 0.9
# Most passes over a source.
MOST_REPEATS = 4.0

_STEPS = 64
_KEYS = 1 << 62


def count_words(text: str | Column) -> Column:
    """Words between white space, as the size of a document in tokens. In
    scripts without such spaces every character counts as a word."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^\s{UNSPACED}]+|[{UNSPACED}]")), F.lit(0)).cast("long")


def find_exponent(totals: DataFrame, target_entropy: float = TARGET_ENTROPY, most_repeats: float = MOST_REPEATS) -> float:
    """The exponent for sources with the given ``tokens``.

    Raising it lowers both the entropy and the repeats, so it is raised for
    as long as the entropy stays above the target or the smallest source is
    repeated too often. One pass over the totals tries 64 exponents, which
    is six halvings. No source, or one, gives 1.
    """
    sources = totals.filter("tokens > 0")
    size = sources.agg(
        F.sum("tokens").alias("total"), F.count("*").alias("n"), F.max("tokens").alias("most"), F.min("tokens").alias("least")
    ).first()
    if size["n"] < 2:
        return 1.0
    log_share = F.log(F.col("tokens") / F.lit(size["total"]))
    spread = F.log(F.lit(size["most"] / size["least"]))
    low, high = 0.0, 1.0
    for _ in range(3):
        step = (high - low) / _STEPS
        power = F.exp(F.col("exponent") * log_share)
        entropy = F.log(F.sum(power)) - F.col("exponent") * F.sum(power * log_share) / F.sum(power)
        may_rise = (entropy >= target_entropy * F.log(F.lit(size["n"]))) | (
            F.exp((1 - F.col("exponent")) * spread) > most_repeats
        )
        exponents = F.transform(F.sequence(F.lit(0), F.lit(_STEPS)), lambda i: i * F.lit(step) + F.lit(low))
        tried = sources.withColumn("exponent", F.explode(exponents))
        best = tried.groupBy("exponent").agg(may_rise.alias("may_rise")).filter("may_rise").agg(F.max("exponent")).first()[0]
        low, high = (low, low + step) if best is None else (best, min(best + step, high))
        if low >= high:
            break
    return low


def source_plan(
    documents: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    target_entropy: float = TARGET_ENTROPY,
    most_repeats: float = MOST_REPEATS,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row per source: ``tokens``, ``weight``, the ``passes`` over its
    documents that the weight and the budget ask for, and ``last_key``, where
    the last pass is cut off.

    ``budget`` is the number of tokens of the whole mix. Without one it is
    the smallest for which every document is used at least once.
    """
    counted = documents.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"), count_words(text_col).alias("tokens"))
    totals = reliable_checkpoint(counted.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n_docs")))
    exponent = find_exponent(totals, target_entropy, most_repeats)
    total, most = totals.agg(F.sum("tokens"), F.max("tokens")).first()
    share = F.col("tokens") / F.lit(max(total or 0, 1))
    power = F.when(F.col("tokens") > 0, F.pow(share, F.lit(exponent))).otherwise(0.0)
    norm = totals.agg(F.sum(power)).first()[0] or 1.0
    if budget is None:
        budget = (most or 0) ** (1 - exponent) * (total or 0) ** exponent * norm
    sources = totals.withColumn("weight", power / norm).withColumn(
        # Rounded so that a whole number of passes stays whole; a source without tokens is used once.
        "passes",
        F.when(F.col("tokens") > 0, F.round(F.lit(float(budget)) * F.col("weight") / F.col("tokens"), 9)).otherwise(1.0),
    )
    sources = reliable_checkpoint(sources.withColumn("room", F.floor((F.col("passes") % 1) * F.col("tokens"))))

    # Where the last pass ends: token sums of ranges of keys lead to one
    # range, and only the documents in that range are put in order.
    cut = sources.filter("room > 0").select("source", "room", "passes", F.ceil(F.sqrt("n_docs")).alias("ranges"))
    last = counted.alias("d").join(small_side(cut).alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
    last = last.select("c.*", "tokens", order_key(F.col("id"), F.floor("passes").cast("int"), seed).alias("key"))
    last = last.withColumn("range", F.floor(F.col("key") / F.lit(float(_KEYS)) * F.col("ranges")))
    sums = last.groupBy("source", "room", "range").agg(F.sum("tokens").alias("tokens"), F.max("key").alias("key"))
    so_far = Window.partitionBy("source").orderBy("range")
    sums = sums.select(
        "source",
        "range",
        "room",
        F.sum("tokens").over(so_far).alias("reached"),
        (F.sum("tokens").over(so_far) - F.col("tokens")).alias("before"),
        F.lag("key").over(so_far).alias("key_before"),
    )
    ends = reliable_checkpoint(sums.filter("reached > room and before <= room").drop("reached"))
    inside = last.drop("room").alias("l").join(
        small_side(ends).alias("e"), F.col("l.source").eqNullSafe(F.col("e.source")) & (F.col("l.range") == F.col("e.range"))
    )
    inside = inside.select("e.*", "tokens", "key")
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy("source", "range").orderBy("key"))
    found = (
        inside.withColumn("fits", reached <= F.col("room"))
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("key"))), F.max("key_before"), F.lit(-1)).alias("last_key"))
    )
    return reliable_checkpoint(
        sources.alias("s")
        .join(small_side(reliable_checkpoint(found)).alias("f"), F.col("s.source").eqNullSafe(F.col("f.source")), "left")
        .select("s.source", "s.tokens", "weight", "passes", F.coalesce("last_key", F.lit(-1)).alias("last_key"))
    )


def order_key(id_: Column, block: Column, seed: int) -> Column:
    """Place of a document in a block's permutation, from 0 to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), block.cast("int"), id_), 2)


def mix_sources(
    documents: DataFrame, plan: DataFrame, source_col: str = "source", id_col: str = "doc_id", seed: int = 0, out_col: str = "mix"
) -> DataFrame:
    """``documents``, each repeated as its source's plan asks, with a struct
    ``out_col``: the ``block`` (pass) of the copy, the source's ``weight`` and
    the copy's ``place`` from 0 to 1 in the mix.

    Ordered by ``place``, every stretch of the mix holds the sources by their
    weights. Rows of one id keep together when a last pass is cut off. A NULL
    source is a source of its own. An existing column ``out_col`` is replaced.
    """
    documents = documents.drop(out_col)
    of_source, block, key = (free_name(documents, name) for name in ("plan_of_source", "block_of_copy", "key_of_copy"))
    own = plan.select(F.struct("source", "weight", "passes", "last_key").alias(of_source))
    p = F.col(of_source)
    copies = (
        documents.join(small_side(own), F.col(source_col).eqNullSafe(p["source"]))
        .withColumn(block, F.explode(F.sequence(F.lit(0), F.floor(p["passes"]).cast("int"))))
        .withColumn(key, order_key(F.col(id_col), F.col(block), seed))
        .filter((F.col(block) < F.floor(p["passes"])) | (F.col(key) <= p["last_key"]))
    )
    place = F.least((F.col(block) + F.col(key) / F.lit(float(_KEYS))) / p["passes"], F.lit(1.0))
    mix = F.struct(F.col(block).alias("block"), p["weight"].alias("weight"), place.alias("place"))
    return copies.withColumn(out_col, mix).drop(of_source, block, key)
