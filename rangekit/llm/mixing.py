"""Mixtures of sources in given proportions, by Sainte-Lague apportionment.

A mixture is dealt out in blocks of equally many words.  Every source is split
into shards, and a shard earns a block for each quotient ``target / (2 j - 1)``
that reaches half a block: the highest quotients win, so quotas are whole blocks
and follow the targets.  Within a shard the blocks run through the documents in
a seeded order; a quota beyond the shard's own size takes them again from the
start.  Everything is DataFrame expressions and one window per shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangekit.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
BROADCAST_ROWS = 100_000


def word_count(text: str) -> Column:
    """Words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add each source's ``target`` words to rows of (source, source_size, weight).

    ``share`` times all words are split by weight.  No target passes
    ``max_repeats`` times its source; the excess goes to the others by weight.
    Sources are taken in the order in which a rising level (words per weight)
    reaches their limits: the level rises while it passes limits and falls after,
    so its highest value settles all targets in one pass over a row per source.
    """
    filled = Window.orderBy("__room", "source")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy(F.lit(1))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    left = F.lit(float(share)) * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("__limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("__limit", limit).withColumn("__room", F.col("__limit") / F.col("weight"))
            .withColumn("__level", left / weight_left)
            .withColumn("target", F.least("__limit", F.max("__level").over(all_rows) * F.col("weight")))
            .drop("__limit", "__room", "__level"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, ordered by name with null last, the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], share: float = 1.0, max_repeats: float = 2.0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source", block_words: int = 4,
                shard_words: int = 1_000_000, seed: int = 17) -> DataFrame:
    """Decide how many words of each document a mixture takes.

    Adds ``size`` (words of the document), ``source_size``, ``target`` (both of
    its source) and ``taken``: ``taken / size`` is how often the document is to be
    read, whole documents but for one per shard, whose first words are read once
    more.  Columns of these names are replaced.  The same rows and seed give the
    same mixture; a null source is a source of its own; documents without words
    are kept and take nothing.
    """
    sized = docs.withColumn("size", word_count(text))
    sources = cut_lineage(source_targets(cycled_weights(
        sized.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size")), weights),
        share, max_repeats).select(F.col("source").alias("__source"), "source_size", "target"))
    if sources.count() <= BROADCAST_ROWS:
        sources = F.broadcast(sources)
    dealt = F.xxhash64(F.lit(seed), F.col(doc_id))
    shard = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(doc_id)), F.ceil(F.col("source_size") / shard_words) + 1)
    line = Window.partitionBy("__source", "__shard")
    order = line.orderBy("__dealt", doc_id, "size").rowsBetween(Window.unboundedPreceding, 0)
    size = F.greatest("source_size", F.lit(1))  # a source may have no words at all
    quota = F.floor(F.col("__words") * F.col("target") / size / block_words + 0.5) * block_words
    again = F.col("__quota") - F.floor(F.col("__quota") / F.col("__words")) * F.col("__words")
    begin = F.col("__end") - F.col("size")
    taken = (F.floor(F.col("__quota") / F.col("__words")) * F.col("size")
             + F.greatest(F.lit(0), F.least(again, F.col("__end")) - begin))
    return (sized.drop("source_size", "target", "taken")
            .join(sources, sized[source].eqNullSafe(F.col("__source")))
            .withColumn("__shard", shard).withColumn("__dealt", dealt)
            .withColumn("__words", F.sum("size").over(line)).withColumn("__end", F.sum("size").over(order))
            .withColumn("__quota", F.least(quota, F.floor(F.col("__words") * F.lit(float(max_repeats)))))
            .withColumn("taken", F.when(F.col("__words") > 0, taken).otherwise(0).cast("long"))
            .drop("__source", "__shard", "__dealt", "__words", "__end", "__quota"))


def readings(mixed: DataFrame) -> DataFrame:
    """A row for each time that a mixture reads a document, with the words it reads as ``read``.

    ``mixed`` has the columns of ``mix_sources``.  Documents that take nothing have no row.
    """
    whole = F.array_repeat("size", F.expr("int(taken div size)"))
    rest = F.filter(F.array(F.col("taken") % F.col("size")), lambda words: words > 0)
    return mixed.filter("size > 0 AND taken > 0").withColumn("read", F.explode(F.concat(whole, rest)))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word, for texts that have more words."""
    return F.array_join(F.slice(F.split(text, WORD_END, words.cast("int") + 1), F.lit(1), words.cast("int")), "")
