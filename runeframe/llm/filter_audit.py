"""How the filters of a corpus interact: what each one removes, repeats and costs, in every order."""

from __future__ import annotations

import json
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import pin
from .storage import scratch_tables

FILTERS = "ABCDE"


def words(text: Column) -> Column:
    """The words between ASCII white space."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")


def text_filters(text: Column) -> dict[str, Column]:
    """The filters that judge a text by itself; true where it fails. Every Column is never null."""
    listed = words(text)
    capitals = F.octet_length(text) - F.octet_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(listed) < 100,
            "B": 100 * F.size(F.array_distinct(listed)).cast("long") < 80 * F.size(listed).cast("long"),
            "C": 100 * capitals.cast("long") > 10 * F.char_length(text).cast("long"),
            "D": text.rlike("[#$%&*|]")}


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (doc_id, digest) whose digest some smaller doc_id has too."""
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    return texts.join(firsts, "digest").filter("doc_id > first_id")


def all_steps() -> Column:
    """One struct for each order and step: its filter, and the filters that have been applied before
    and after it, in alphabetical order."""
    steps = [{"filter_order": "".join(order), "step": i + 1, "name": order[i],
              "before": "".join(sorted(order[:i])), "after": "".join(sorted(order[:i + 1]))}
             for order in permutations(FILTERS) for i in range(len(FILTERS))]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,name:string,before:string,after:string>>")


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every part (``lang``; null: empty string), order of the filters A to E and step.

    Texts fail A with under 100 words, B with under 80 % distinct words, C with over 10 % capital
    letters, D with one of ``#$%&*|``, E when a smaller doc_id has the same text. Columns: part,
    filter_order, step, kept (after the step), removed (by it), redundant (fail its filter but were
    removed before), unique_fails (fail no other filter), good_lost and toxic_lost (removed with label
    quality or toxic 1), and shapley (removed by the filter, summed over all orders).

    Each filter has a stored table with the numbers of the rows that fail it. What survives the filters
    of a prefix is found by left-anti joins with their tables: one filter after the other is applied
    to the survivors of every prefix that came before. What fails a filter at all is found by left-semi
    joins. The order within a prefix does not matter, so there are 32 prefixes and not 325.

    A null text is empty, a null doc_id is no copy and has no label, repeated rows count each, and
    other columns are ignored. A label counts when any row of its doc_id has it. An empty table gives
    no rows."""
    text = F.coalesce("text", F.lit(""))
    own = text_filters(text)
    with scratch_tables(documents.sparkSession, "filter-audit") as store:
        # Numbered once and written, as a doc_id may be null or stand for several rows.
        rows = store(documents.select(
            F.monotonically_increasing_id().alias("row_id"), "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"), *[failed.alias(f"fails_{name}") for name, failed in own.items()]))
        failing = {name: rows.filter(f"fails_{name}").select("row_id") for name in own}
        failing["E"] = later_copies(rows.select("row_id", "doc_id", "digest")).select("row_id")
        failing = {name: store(ids) for name, ids in failing.items()}
        marks = labels.groupBy("doc_id").agg(*[F.max((F.col(x) == 1).cast("int")).alias(x) for x in ("quality", "toxic")])
        whole = store(rows.select("row_id", "doc_id", "part").join(marks, "doc_id", "left").select(
            "row_id", "part", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"), F.lit("").alias("of")))
        survivors = [whole]
        for name in FILTERS:
            # Merge joins, as the id tables grow with the corpus.
            left = reduce(DataFrame.union, survivors).join(failing[name].hint("merge"), "row_id", "left_anti")
            left = left.withColumn("of", F.concat("of", F.lit(name)))
            survivors.append(left if name == FILTERS[-1] else store(left))
        failures = [whole.join(failing[name].hint("merge"), "row_id", "left_semi").withColumn("of", F.lit(f"fails {name}")) for name in FILTERS]
        counts = pin(reduce(DataFrame.union, survivors + failures).groupBy("part", "of").agg(
            F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))
    by_part = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("of", F.struct("n", "good", "toxic")))).alias("counts"))
    steps = by_part.select("part", "counts", F.explode(all_steps()).alias("at")).select("part", "counts", "at.*")

    def count(of: Column, what: str = "n") -> Column:
        return F.coalesce(F.col("counts")[of][what], F.lit(0)).cast("long")

    def lost(what: str = "n") -> Column:
        return count(F.col("before"), what) - count(F.col("after"), what)

    others = F.replace(F.lit(FILTERS), F.col("name"), F.lit(""))
    return steps.withColumn("removed", lost()).select(
        "part", "filter_order", "step", count(F.col("after")).alias("kept"), "removed",
        (count(F.concat(F.lit("fails "), "name")) - F.col("removed")).alias("redundant"),
        (count(others) - count(F.lit(FILTERS))).alias("unique_fails"), lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
        F.sum("removed").over(Window.partitionBy("part", "name")).alias("shapley"))
