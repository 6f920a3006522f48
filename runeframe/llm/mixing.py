"""Mixing sources by temperature: flatter weights than the token shares, within a repetition limit.

DataFrame functions only."""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import files_for, pin

#: Entropy that the weights should reach, as a share of the greatest possible (all sources equal).
EVENNESS = 0.95
#: Most times that a document may appear in the mixture.
MOST_EPOCHS = 2.0
#: Tokens of one block. Every block holds the sources in their target proportions.
BLOCK_TOKENS = 1_000_000
#: Parts into which each source's permutation is cut, so that no task orders a whole source.
PARTS = 4096
#: Exponents tried in one pass over the sources, and passes; together they cut [0, 1] 2^20 times.
TRIALS, PASSES = 32, 4


def choose_exponent(sources: DataFrame, evenness: float = EVENNESS, most_epochs: float = MOST_EPOCHS) -> float:
    """The exponent for the token shares (``tokens`` by source): the largest in [0, 1] whose weights
    reach the evenness, or a larger one where that would repeat a source more than ``most_epochs``
    times while the largest passes once.

    Each pass evaluates many exponents in one aggregation and keeps the interval where the
    conditions change, a bisection in wider steps; only those sums reach the driver."""
    total, n, least, largest = sources.agg(F.sum("tokens"), F.count(F.lit(1)), F.min("tokens"), F.max("tokens")).first()
    if not n or n == 1:
        return 1.0
    share = F.col("tokens") / F.lit(total)
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / TRIALS for i in range(TRIALS + 1)]
        sums = sources.agg(*[x for a in tried for x in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share)))]).first()

        def too_uneven(i: int) -> bool:
            mass, moment = sums[2 * i], sums[2 * i + 1]
            return log(mass) - tried[i] * moment / mass < evenness * log(n)

        def repeats_too_often(i: int) -> bool:
            return (largest / least) ** (1 - tried[i]) > most_epochs

        step = next((i for i in range(1, TRIALS + 1) if too_uneven(i) and not repeats_too_often(i)), TRIALS)
        low, high = tried[step - 1], tried[step]
    return high


def mixture_plan(documents: DataFrame, evenness: float = EVENNESS, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """One row for every time a document appears in the mixture: doc_id, source, epoch (from 0),
    tokens, weight (of its source), block and position in the block.

    The budget lets the largest source, by tokens, pass exactly once, so every document appears at
    least once; others repeat up to ``most_epochs`` times. Each epoch is a new permutation of the
    source; the last may be cut short by the budget. Tokens are words between ASCII white space, one
    at least, so null and empty texts take part. A null source is a source of its own. Repeated rows
    are planned one by one, and other columns are ignored."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    docs = pin(documents.select("doc_id", "source", F.greatest(words, F.lit(1)).cast("long").alias("tokens")))
    key = F.struct(F.col("source").isNull(), F.coalesce("source", F.lit("")))
    docs = docs.withColumn("source_key", F.xxhash64(key))
    sources = pin(docs.groupBy("source_key").agg(F.sum("tokens").alias("tokens")), files_for(docs.count()))
    exponent = choose_exponent(sources, evenness, most_epochs)
    largest, mass = sources.agg(F.max("tokens"), F.sum(F.pow(F.col("tokens").cast("double"), F.lit(exponent)))).first()
    if largest is None:
        largest, mass = 1, 1.0
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent)) / F.lit(mass)
    budget = largest / (float(largest) ** exponent / mass)
    goals = sources.select("source_key", weight.alias("weight"), F.round(weight * F.lit(budget)).cast("long").alias("budget"), F.col("tokens").alias("epoch_tokens"))
    drawn = (docs.join(goals, "source_key")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil((F.col("budget") / F.col("epoch_tokens")) - 1).cast("int"))))
             .withColumn("draw", F.xxhash64("doc_id", "epoch", F.lit(17)))
             .withColumn("part", F.pmod("draw", F.lit(PARTS))))
    # Tokens before a document: those of earlier parts of its epoch, then those before it in its part.
    parts = drawn.groupBy("source_key", "epoch", "part").agg(F.sum("tokens").alias("part_tokens"))
    earlier = Window.partitionBy("source_key", "epoch").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_key", "epoch", "part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("parts_before"))
    within = Window.partitionBy("source_key", "epoch", "part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (drawn.withColumn("before", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
              .join(parts, ["source_key", "epoch", "part"])
              .withColumn("at", F.col("epoch") * F.col("epoch_tokens") + F.col("parts_before") + F.col("before"))
              .filter((F.col("epoch") == 0) | (F.col("at") < F.col("budget"))))
    blocks = max(1, ceil(budget / BLOCK_TOKENS))
    block = F.least(F.floor(F.col("at") * F.lit(blocks) / F.col("budget")), F.lit(blocks - 1)).cast("long")
    order = Window.partitionBy("block").orderBy(F.xxhash64("draw", F.lit(23)), "doc_id", "epoch")
    return placed.withColumn("block", block).select(
        "doc_id", "source", "epoch", "tokens", "weight", "block", F.row_number().over(order).alias("position"))


def mix_sources(documents: DataFrame, evenness: float = EVENNESS, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """The documents as often as the mixture has them, each at least once; columns as they were."""
    times = (mixture_plan(documents, evenness, most_epochs).filter("doc_id IS NOT NULL")
             .groupBy(F.col("doc_id").alias("planned_id")).agg(F.max("epoch").alias("last_epoch")))
    # The documents travel as one struct, so their columns may have any names.
    rows = documents.select(F.struct("*").alias("document"))
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("last_epoch", F.lit(0))))
    return rows.join(times, F.col("document.doc_id") == F.col("planned_id"), "left").select("document", copies.alias("copy")).select("document.*")
