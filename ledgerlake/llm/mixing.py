"""Mixing sources to target weights.

Each source gets a budget of words from its weight. Its documents are put in
a random but repeatable order by a hash of their key, cut into ranges of that
hash; the sums of the ranges and the running sums within them tell each
document its place, and the source is cut exactly where its budget ends. A
budget above the source's size first takes whole epochs of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

#: Documents in one range of a source's random order, on average.
RANGE_DOCUMENTS = 5_000
#: Weights of the sources in their order, repeating.
WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3


def random_order(key: str = "doc_id") -> Column:
    return F.xxhash64(F.col(key), F.lit("mixing"))


def budgets(sizes: DataFrame) -> DataFrame:
    """A row for each ``source`` of ``sizes`` (source, size) with
    ``source_size``, ``documents`` and ``target``.

    The targets share the size of all sources by weight. None exceeds
    ``MOST_EPOCHS`` times its source; what that leaves goes to the others. So
    a target is weight times level, or its cap, where the level is the largest
    ratio of what is left to the weights left, as sources reach their caps.
    """
    # These windows run over one row for each source.
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    return (sources.withColumn("place", F.row_number().over(by_source) - 1).withColumn("weight", weight)
            .withColumn("cap", MOST_EPOCHS * F.col("source_size")).withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(filled), F.lit(0)))
            .withColumn("weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0)))
            .withColumn("level", F.max(F.col("left") / F.col("weights")).over(everything))
            .select("source", "source_size", "documents",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mix(documents: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """What the mix takes of every document: ``key``, ``size`` (words of the
    text; null: 0), ``source_size``, ``target`` (of its source), ``taken``
    (words, repeats counted), ``epochs`` (whole repeats) and ``source``.

    Within a source the taken words add up to the target, rounded: the
    document in which the budget ends gives only its share. A null source is
    a source of its own. The same rows give the same mix.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")
    sizes = staged(documents.select(F.col(key).alias("k"), F.col(source).alias("source"), words.alias("size"),
                                    random_order(key).alias("h")))
    plan = budgets(sizes).withColumnRenamed("source", "s")
    ranges = F.ceil(F.col("documents") / RANGE_DOCUMENTS)
    placed = (sizes.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
              .withColumn("range", F.floor((F.col("h") / 2.0**64 + 0.5) * ranges)))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("source", "range").agg(F.sum("size").alias("inside"))
              .select(F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("inside").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("source", "range").orderBy("h", "k", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    share = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("start") - F.col("sum") + F.col("size")))
    return (placed.withColumn("sum", F.sum("size").over(within))
            .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .withColumn("epochs", epochs).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
            .select(F.col("k").alias(key), "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + share).alias("taken"), "epochs", "source"))


def draw(documents: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The mixed documents themselves, with their columns: each as often as the
    mix takes it, the one in which a budget ends in whole.

    Since the order is that of a hash, a source is cut by one value of it, and
    the texts need not be shuffled. A source without any word gives nothing.
    """
    taken = mix(documents, text, source, key)
    last = F.max(F.when(F.col("taken") > F.col("epochs") * F.col("size"), random_order(key)))
    cuts = taken.groupBy("source").agg(F.max("epochs").alias("epochs"), last.alias("last"))
    # Each row is one value until the end, so that its columns may have any name.
    rows = documents.select(F.struct("*").alias("document"), F.col(source).alias("s"), random_order(key).alias("h"))
    copies = F.col("epochs") + F.when(F.col("h") <= F.col("last"), 1).otherwise(0)
    joined = rows.join(cuts, F.col("s").eqNullSafe(F.col("source"))).withColumn("copies", copies).filter("copies > 0")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
