"""Mix sources to tempered weights.

A source's natural share is its share of all tokens. Raising the shares to an
exponent between 0 and 1 and normalising moves weight from large to small
sources; the exponent is bisected to the least change that meets a target
entropy, or the most that a limit on repetition allows. The weights are then
realised: each source is read in epochs, every epoch a new permutation of its
documents, and the last one is cut where the source's token budget ends. A
document's place tells its block, and each block holds all sources at their
weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedstats.llm.storage import RunTables, read_corpus_table

MAX_REPETITION = 1.5
BLOCKS = 256
# Steps of the token counts by which the last, partial epoch is cut.
SLICES = 4096
_PARTS = 16


def count_tokens(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(epoch: Column, seed: int) -> Column:
    """A document's place in the permutation of an epoch, uniform in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", epoch.cast("long"), F.lit(seed)), 11) / float(1 << 53)


def fit_exponent(shares: DataFrame, entropy: float | None = None, max_repetition: float | None = None) -> float:
    """The exponent for the positive column ``share`` (summing to 1).

    ``entropy`` is the share of the greatest possible entropy that the mix must
    reach; of all exponents that do, the largest is taken. ``max_repetition``
    bounds how often the most repeated source is read for each time that the
    least repeated one is; of all exponents that keep to it, the smallest. With
    both, the limit on repetition wins. Each step narrows the exponent to a
    sixteenth with one aggregation, so the number of sources does not matter.
    """

    def search(good: Column, low: float, high: float) -> tuple[float, float]:
        """Narrow the range in which ``good``, true for small ``a`` only, turns false."""
        for _ in range(6):
            step = (high - low) / _PARTS
            tried = F.array(*(F.lit(low + i * step) for i in range(1, _PARTS)))
            sums = shares.select("share", F.explode(tried).alias("a")).groupBy("a").agg(
                F.sum(F.pow("share", "a")).alias("z"), F.sum(F.pow("share", "a") * F.ln("share")).alias("s"),
                F.count("*").alias("n"), F.max("share").alias("top"), F.min("share").alias("least"),
            )
            turn = sums.agg(F.max(F.when(good, F.col("a")))).first()[0]
            low = low if turn is None else turn
            high = low + step
        return low, high

    exponent = 1.0
    if entropy is not None:
        reached = F.ln("z") - F.col("a") * F.col("s") / F.col("z") >= entropy * F.ln("n")
        exponent = search(reached, 0.0, 1.0)[0]
    if max_repetition is not None:
        too_often = F.pow(F.col("top") / F.col("least"), 1 - F.col("a")) > max_repetition
        least = search(too_often, 0.0, 1.0)[1]
        exponent = least if entropy is None else max(exponent, least)
    return exponent


def plan_mix(
    spark: SparkSession, docs: DataFrame, entropy: float | None = None, max_repetition: float | None = MAX_REPETITION,
    budget_tokens: int | None = None, seed: int = 0,
) -> DataFrame:
    """How often each source is read: ``source, share, weight, epochs, last_cut``.

    Without ``budget_tokens`` the budget is the smallest that reads every
    document at least once. ``last_cut`` is the place in the last epoch's
    permutation at which the source's budget ends, exact to one slice in
    ``SLICES``. A null source is a source of its own. A source without any
    token is read once.
    """
    sized = docs.select("source", "doc_id", count_tokens(F.col("text")).alias("tokens"))
    tables = RunTables(spark, "mixing")
    sized = tables.keep(sized, "sizes")
    totals = tables.keep(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = totals.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    exponent = fit_exponent(shares, entropy, max_repetition)
    norm = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.min(F.pow("share", F.lit(exponent - 1)))).first()
    weight = F.pow("share", F.lit(exponent)) / F.lit(norm[0] or 1.0)
    # Reads of a source are its weight over its share, times the budget over all tokens.
    scale = budget_tokens / max(total, 1) if budget_tokens is not None else (norm[0] or 1.0) / (norm[1] or 1.0)
    plan = shares.select("source", "tokens", "share", weight.alias("weight"), F.round(weight / F.col("share") * F.lit(scale), 9).alias("epochs"))

    last = F.floor("epochs")
    slices = (
        sized.join(plan.select(F.col("source").alias("of"), "epochs"), F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source", F.floor(_draw(last, seed) * SLICES).alias("slice")).agg(F.sum("tokens").alias("held"))
    )
    up_to = Window.partitionBy("source").orderBy("slice")
    slices = slices.withColumn("end", F.sum("held").over(up_to)).select(F.col("source").alias("of"), "slice", "held", "end")
    wanted = (F.col("epochs") - last) * F.col("tokens")
    begin = F.col("end") - F.col("held")
    cut = F.min(F.when((begin <= wanted) & (F.col("end") > wanted), (F.col("slice") + (wanted - begin) / F.col("held")) / SLICES))
    plan = plan.join(slices, F.col("source").eqNullSafe(F.col("of"))).groupBy("source", "share", "weight", "epochs").agg(F.coalesce(cut, F.lit(0.0)).alias("last_cut"))
    silent = totals.where("tokens = 0").select("source", F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0))
    return tables.keep(plan.union(silent), "plan")


def mix(docs: DataFrame, plan: DataFrame, blocks: int = BLOCKS, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, one for each time it is read, with a struct ``reading``: ``epoch, place, block``.

    ``place`` in [0, 1) orders the whole mix. Rows that repeat a ``doc_id`` are
    read at the same places.
    """
    read = F.struct(*docs.columns)
    last = F.floor("p.epochs")
    joined = docs.select(read.alias("row"), "doc_id", F.col("source").alias("from")).join(
        plan.select(F.struct("*").alias("p")), F.col("from").eqNullSafe(F.col("p.source"))
    )
    partial = _draw(last, seed) < F.col("p.last_cut")
    epochs = F.when(last + partial.cast("long") > 0, F.sequence(F.lit(0).cast("long"), last + partial.cast("long") - 1))
    rows = joined.select("row", "p", "doc_id", F.explode(epochs).alias("epoch"))
    draw = _draw(F.col("epoch"), seed)
    within = F.when(F.col("epoch") < last, draw).otherwise(draw / F.col("p.last_cut") * (F.col("p.epochs") - last))
    place = F.least((F.col("epoch") + within) / F.col("p.epochs"), F.lit(1 - 2**-53))
    return rows.select("row.*", F.struct("epoch", place.alias("place"), F.floor(place * blocks).cast("int").alias("block")).alias("reading"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the table ``documents``: ``doc_id, source, epoch, block, place``, one row for each reading of a document."""
    docs = read_corpus_table(spark, root, "documents")
    return mix(docs.select("doc_id", "source"), plan_mix(spark, docs)).select("doc_id", "source", "reading.epoch", "reading.block", "reading.place")
