"""Mix sources to target shares of all words: entropy balancing gives each document a rate, rounding makes it whole copies.

* A source's words are its documents' sizes. Its target is its weight's share of all words; what lies above
  ``MOST_COPIES`` times the source goes to the other sources.
* Among all rates between 0 and ``MOST_COPIES`` that reach a source's target, the ones of least relative entropy to
  one copy each are exponentially tilted by document size. One number for each source, the dual variable, sets the tilt.
  Newton steps find all of them at once, each from sums over the whole table.
* Documents are dealt by a hash to blocks of one source. Within a block, from long to short, what rounding one
  document misses is passed on to the next, so a source's words come as near to its target as its short documents allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmetry.operators.ordering import with_positions
from clickmetry.runtime import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
BLOCK_ROWS = 256
TOLERANCE, STEPS = 1e-5, 60


def _key() -> Column:
    """A source's name as a join key. NULL is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words each source should give.

    Sources, in binary order with NULL last, weigh ``weights`` in turn. The level, words for each unit of weight, is
    raised until the sources below ``MOST_COPIES`` times their size take up what the others leave.
    """
    order = [F.col("source").asc_nulls_last()]
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = with_positions(sources, order).withColumn("weight", weight).withColumn("most", MOST_COPIES * F.col("source_size")).drop("position").checkpoint()
    level, before = 0.0, None
    while level != before:
        before, full = level, F.col("most") <= level * F.col("weight")
        total, taken, rest = weighted.agg(F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        level = ((total or 0) - (taken or 0)) / rest if rest else level
    return weighted.withColumn("target", F.least("most", level * F.col("weight")).cast("double")).drop("weight", "most")


def _rate(tilt: Column, size: Column, mean: Column) -> Column:
    """Copies of a document: 1 without a tilt, towards 0 or ``MOST_COPIES`` for long documents with one."""
    return MOST_COPIES / (1 + (MOST_COPIES - 1) * F.exp(F.greatest(F.least(-tilt * size / mean, F.lit(700.0)), F.lit(-700.0))))


def tilts(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``key, tilt``: the dual variable of each source whose target is neither 0 nor all it can give.

    ``sizes`` has ``key, size, documents`` and ``sources`` has ``key, source_size, target, mean``.
    """
    free = sources.where((F.col("target") > 0) & (F.col("target") < MOST_COPIES * F.col("source_size")))
    share = F.col("target") / F.col("source_size")
    state = free.select("key", "target", "mean", (-F.log((MOST_COPIES / share - 1) / (MOST_COPIES - 1))).alias("tilt"),
                        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(float("inf")).alias("off")).checkpoint()
    for _ in range(STEPS):
        worst = state.agg(F.max("off")).first()[0]
        if worst is None or worst <= TOLERANCE:
            break
        rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"))
        words = F.col("documents") * F.col("size") * rate
        sums = (sizes.join(state, "key").groupBy("key", *[c for c in state.columns if c not in ("key", "off")])
                .agg(F.sum(words).alias("words"), F.sum(words * F.col("size") / F.col("mean") * (1 - rate / MOST_COPIES)).alias("slope")))
        below = F.col("words") < F.col("target")
        low, high = F.when(below, F.col("tilt")).otherwise(F.col("low")), F.when(below, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + F.log(F.col("target") / F.col("words")) * F.try_divide("words", "slope")
        reach = 2 * F.abs("tilt") + 1  # as far as a step goes where nothing bounds it
        least = F.when(low == float("-inf"), F.col("tilt") - reach).otherwise(low)
        most = F.when(high == float("inf"), F.col("tilt") + reach).otherwise(high)
        step = F.when((newton > least) & (newton < most), newton).otherwise((least + most) / 2)
        off = F.abs(F.col("words") / F.col("target") - 1)
        state = sums.select("key", "target", "mean", F.when(off <= TOLERANCE, F.col("tilt")).otherwise(step).alias("tilt"),
                            low.alias("low"), high.alias("high"), off.alias("off")).checkpoint()
    return state.select("key", F.round("tilt", 6).alias("tilt"))  # sums of doubles differ in their last digits from run to run


def _copies(block: Column) -> Column:
    """Whole copies for a block's documents, an array of ``size, rate, times`` from long to short; all ``times`` rows of one together."""
    start = F.struct(F.lit(0.0).alias("missed"), F.array().cast("array<long>").alias("copies"))

    def step(so_far: Column, unit: Column) -> Column:
        wanted = F.when(unit["size"] > 0, unit["rate"] * unit["times"] + so_far["missed"] / unit["size"]).otherwise(unit["times"])
        copies = F.least(F.greatest(F.round(wanted), F.lit(0.0)), MOST_COPIES * unit["times"]).cast("long")
        missed = so_far["missed"] + unit["size"] * (unit["rate"] * unit["times"] - copies)
        return F.struct(missed.alias("missed"), F.concat(so_far["copies"], F.array(copies)).alias("copies"))

    return F.aggregate(block, start, step, lambda done: done["copies"])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``doc_id, source, size, source_size, target, rate, copies, taken`` for every row of ``docs (doc_id, source, text)``.

    ``size`` counts the words of ``text``, runs of characters other than ASCII white space; a NULL text has none. ``copies``, from 0
    to ``MOST_COPIES``, says how often the mix takes the document and ``taken`` how many words that is. Repeated
    rows differ by one copy at most, a NULL ``source`` is a source of its own, and a document without words has one
    copy. An empty table gives no rows. Only ids, sources and sizes are shuffled, never texts.
    """
    checkpoint_root(docs.sparkSession)
    units = (docs.select("doc_id", F.col("source").cast("string").alias("source"), F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
             .groupBy("doc_id", "source", "size").agg(F.count("size").alias("times")).withColumn("key", _key()).checkpoint())
    sizes = units.groupBy("key", "source", "size").agg(F.sum("times").alias("documents"), F.count("times").alias("units")).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"), F.sum("documents").alias("documents"), F.sum("units").alias("units"))
    sources = (source_targets(totals, weights).withColumn("key", _key()).drop("source")
               .withColumn("mean", F.col("source_size") / F.col("documents")).checkpoint())
    tilted = sources.join(tilts(sizes, sources), "key", "left").withColumn("blocks", F.ceil(F.col("units") / BLOCK_ROWS))
    tilted = tilted.drop("documents", "units").checkpoint()  # a large source's documents can be split only if both sides come straight from a shuffle
    rate = F.when(F.col("tilt").isNotNull(), _rate(F.col("tilt"), F.col("size"), F.col("mean"))).when(F.col("target") > 0, float(MOST_COPIES)).otherwise(1.0)
    unit = F.struct("size", "doc_id", rate.alias("rate"), "times")
    blocks = (units.join(tilted, "key").withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.col("blocks")))
              .repartition("key", "block")  # otherwise the blocks of a source would stay together
              .groupBy("key", "block", "source", "source_size", "target").agg(F.sort_array(F.collect_list(unit), asc=False).alias("units")))
    rows = (blocks.select("source", "source_size", "target", F.explode(F.arrays_zip("units", _copies(F.col("units")).alias("copies"))).alias("unit"))
            .select("unit.units.*", "source", "source_size", "target", "unit.copies"))
    # Repeated rows come back in two steps, so that no array is as long as their number.
    thousands = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("times") - 1) / 1000)))
    return (rows.withColumn("thousand", thousands)
            .withColumn("each", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(1000), F.col("times") - 1000 * F.col("thousand")))))
            .withColumn("copies", F.floor(F.col("copies") / F.col("times"))
                        + (1000 * F.col("thousand") + F.col("each") <= F.col("copies") % F.col("times")).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "rate", "copies", (F.col("size") * F.col("copies")).alias("taken")))
