"""Mix the documents of several sources to target weights by weighted fair
queueing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.prefix import running_total
from barsmith.sources.tables import shared_folder

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs of characters other than ASCII white space)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size`` and
    ``target``, its share of the summed sizes.

    Sources in code-point order, null last, take ``weights`` in turn. A target
    stops at ``max_repeats`` times the source's size and the excess is shared
    again by weight. In order of cap per weight, the sources up to some point
    stop at their caps and the rest share what is left; the level of that
    point solves all rounds of re-sharing at once."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy("_level", "source_no")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    totals = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    table = F.array(*[F.lit(float(w)) for w in weights])
    levels = (totals.withColumn("source_no", F.row_number().over(by_name) - 1)
              .withColumn("_weight", F.get(table, F.col("source_no") % len(weights)))
              .withColumn("_cap", F.col("source_size") * max_repeats)
              .withColumn("_level", F.col("_cap") / F.col("_weight"))
              .withColumn("_open", (F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                          / F.sum("_weight").over(rest)))
    shared = levels.withColumn("_share", F.min(F.when(F.col("_open") <= F.col("_level"), F.struct("_level", "_open")))
                               .over(everything)["_open"])
    return shared.select("source", "source_no", F.col("source_size").cast("long").alias("source_size"),
                         F.least(F.col("_cap"), F.col("_share") * F.col("_weight")).alias("target"))


def mixing_schedule(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17,
                    slices: int = 4096) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target``, ``copies`` and ``finish`` (virtual
    time of the first copy).

    Each source's documents are shuffled by a seeded hash and queued
    ``max_repeats`` times over. A queued copy's virtual time is (words of its
    source served when half of it is through) / (the source's target); the
    half makes whole documents miss a target to either side alike. All copies
    are sorted by that time over ranges and the queue is cut where the words
    taken reach the summed sizes. So every source ends within about one
    document of its target, and reruns agree.

    Rows that share an id and a source are one document with their words
    summed. Null ids and null sources form groups of their own. A null or
    empty text has size 0 and is taken with its neighbours; if no text has a
    word, every document is taken once. Other columns are ignored."""
    shared_folder(docs.sparkSession)
    sizes = (docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                         word_count(F.col(text_col)).alias("size"))
             .groupBy("doc_id", "source").agg(F.sum("size").alias("size")).checkpoint())
    targets = source_targets(sizes, weights, max_repeats)
    rows = (sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .drop("_source"))
    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"))
    queued = running_total(rows, F.col("size"), ["source_no"], [shuffled, F.col("doc_id")],
                           F.shiftrightunsigned(shuffled, 40) % F.lit(slices), "served")
    copies = (queued.withColumn("copy", F.explode(F.array(*[F.lit(i) for i in range(max_repeats)])))
              .withColumn("finish", F.try_divide(F.col("served") - F.col("size") / 2
                                                 + F.col("copy") * F.col("source_size"), F.col("target")))
              .withColumn("finish", F.coalesce("finish", F.col("copy") * 2.0))
              .where("copy = 0 OR finish < 2"))  # the budget is spent near time 1
    taken = _until_budget(copies, slices)
    return taken.groupBy("doc_id", "source", "size", "source_size", "target").agg(
        F.sum("_taken").cast("int").alias("copies"), F.min("finish").alias("finish"))


def _until_budget(copies: DataFrame, slices: int) -> DataFrame:
    """Mark the copies up to the budget (``_taken`` 1, else 0) in the order of
    finish times.

    Finish times fall into equal ranges; whole ranges before the one in which
    the budget runs out are taken, and only that range is sorted row by row."""
    per_range = F.least(F.floor(F.col("finish") * slices), F.lit(2 * slices)).cast("int")
    ranged = copies.withColumn("_range", per_range)
    totals = ranged.groupBy("_range").agg(
        F.sum("size").alias("_words"), F.sum(F.when(F.col("copy") == 0, F.col("size"))).alias("_once"))
    upto = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (totals.withColumn("_left", F.sum(F.coalesce("_once", F.lit(0))).over(Window.partitionBy(F.lit(0)))
                                - F.sum("_words").over(upto) + F.col("_words"))
              .select("_range", "_left", (F.col("_left") >= F.col("_words")).alias("_whole")))
    marked = ranged.join(F.broadcast(starts), "_range")  # at most 2 * slices + 1 rows
    in_range = (Window.partitionBy("_range").orderBy("finish", "source_no", "doc_id")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = marked.where("_whole").withColumn("_taken", F.lit(1))
    cut = (marked.where("NOT _whole AND _left > 0")
           .withColumn("_taken", (F.sum("size").over(in_range) <= F.col("_left")).cast("int")))
    none = marked.where("NOT _whole AND _left <= 0").withColumn("_taken", F.lit(0))
    return whole.unionByName(cut).unionByName(none)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` that the schedule takes, each as
    often as it says, range-sorted by the finish time of each copy, so every
    stretch holds the target mix. Columns stay as they are."""
    plan = mixing_schedule(docs, id_col, text_col, source_col, **options).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_from"), "copies", "finish",
        F.coalesce(F.try_divide("source_size", "target"), F.lit(0.0)).alias("_pass"))
    names = docs.columns
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"))
    joined = row.join(plan, F.col("_row")[id_col].eqNullSafe(F.col("_id"))
                      & F.col("_row")[source_col].eqNullSafe(F.col("_from")))
    repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.orderBy(F.col("finish") + (F.col("_copy") - 1) * F.col("_pass")).select(*[F.col("_row")[c].alias(c) for c in names])
