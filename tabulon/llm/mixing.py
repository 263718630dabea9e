"""Mix sources to target weights by thresholds on a hash of each document.

Every source gets a share of the words in proportion to its weight, at most
``MAX_REPEATS`` times its own size. A source below its target takes whole repeats
of all its documents and one more copy of the documents whose hash lies under a
threshold. The threshold comes from histograms: words are summed per source and
hash bucket, the bucket where the budget runs out is found, and only that bucket
is split further, so no document is ever sorted. A long document at the threshold may leave a
gap; it is filled with the longest documents that fit, until none does.

Defined results: a null text has no words; a null source is a source of its own;
an empty table gives an empty mix. Rows that are equal in id and text are taken or
left together. Documents never depend on other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.sources.staging import staged

MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"

_HASH_BITS = 60
_LEVEL_BITS = 12
_ANY_SIZE = (1 << 63) - 1
_RULES = "array<struct<least:bigint,most:bigint,low:bigint,high:bigint>>"


def word_count(text: Column) -> Column:
    """Words of a text, split at spaces, tabs and line breaks."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def document_hash(doc_id: Column, text: Column) -> Column:
    """A number in ``[0, 2^60)`` that depends on the document alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id, text), 64 - _HASH_BITS)


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``.

    Targets add up to the words of all sources. What a source cannot take, because
    its target would pass ``MAX_REPEATS`` times its size, goes to the others by weight.
    """
    most = F.col("source_size") * MAX_REPEATS
    level, full = 0.0, -1
    while True:
        above = most < F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum("source_size").alias("words"),
            F.coalesce(F.sum(F.when(above, most)), F.lit(0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0)).alias("weights"),
            F.count_if(above).alias("full"),
        ).first()
        if row["full"] == full or not row["weights"]:
            break
        full = row["full"]
        level = (row["words"] - row["fixed"]) / row["weights"]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), most).cast("double"))


def mixing_plan(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: ``repeats`` of every document, and ``rules`` for who is taken once more.

    ``documents`` has ``source``, ``size`` and ``hash``; ``sources`` has ``source``,
    ``source_size`` and ``target``. The first rule is a hash threshold for all documents of
    a source, the others stand for single documents that fill the gap it leaves.
    """
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # Written out first, so that Spark knows how small it is and can send it to the documents.
    state = staged(sources.withColumn("repeats", repeats.cast("bigint")).select(
        "source", "source_size", "target", "repeats",
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("missing"),
        F.lit(0).cast("bigint").alias("low"), F.lit(True).alias("open"),
    ), "mix-sources")
    for rest in range(_HASH_BITS - _LEVEL_BITS, -1, -_LEVEL_BITS):
        state = staged(_split_bucket(documents.where("size > 0"), state, rest), "mix-thresholds")
        if not state.where("open").take(1):
            break
    state = state.withColumn("rules", F.array(_rule(F.lit(0), F.lit(_ANY_SIZE), F.lit(0), F.col("low")))).drop("low", "open")
    while True:
        found = staged(_gap_fillers(documents, state), "mix-gaps")
        if not found.take(1):
            return state.select("source", "source_size", "target", "repeats", "rules")
        state = staged(state.alias("s").join(found.alias("f"), F.col("s.source").eqNullSafe(F.col("f.source")), "left").select(
            "s.source", "source_size", "target", "repeats", F.coalesce("f.left", "missing").alias("missing"),
            F.concat("rules", F.coalesce("f.more", F.array())).alias("rules")), "mix-sources")


def _rule(least: Column, most: Column, low: Column, high: Column) -> Column:
    """Documents with ``least`` to ``most`` words and a hash from ``low`` to below ``high``."""
    named = {"least": least, "most": most, "low": low, "high": high}
    return F.struct(*[value.cast("bigint").alias(name) for name, value in named.items()])


def _gap_fillers(documents: DataFrame, state: DataFrame) -> DataFrame:
    """Per source with documents that still fit: rules for some of them, longest first, and what is then missing.

    One document of each length is looked at, so a source's list is no longer than its gap.
    """
    limits = state.select("source", "missing", "rules").alias("l")
    fitting = documents.alias("d").join(limits, F.col("d.source").eqNullSafe(F.col("l.source"))).where(
        (F.col("size") > 0) & (F.col("size") <= F.col("missing")) & ~taken_once_more(F.col("size"), F.col("hash"), F.col("rules")))
    # Rows that repeat are taken together.
    together = fitting.groupBy("d.source", "size", "hash").agg(F.sum("size").alias("words"), F.max("missing").alias("missing"))
    one_each = together.where("words <= missing").groupBy("source", "words").agg(
        F.min(F.struct("size", "hash")).alias("one"), F.max("missing").alias("missing"))
    longest_first = F.sort_array(F.collect_list(F.struct("words", "one")), asc=False)
    start = F.struct(F.max("missing").alias("left"), F.array().cast(_RULES).alias("more"))

    def take(held: Column, next_: Column) -> Column:
        one = next_["one"]
        rule = _rule(one["size"], one["size"], one["hash"], one["hash"] + 1)
        return F.when(next_["words"] <= held["left"], F.struct(
            (held["left"] - next_["words"]).alias("left"), F.concat(held["more"], F.array(rule)).alias("more"))).otherwise(held)

    by_source = one_each.groupBy("source").agg(longest_first.alias("found"), start.alias("start"))
    return by_source.select("source", F.aggregate("found", F.col("start"), take).alias("taken")).select("source", "taken.*")


def _split_bucket(documents: DataFrame, state: DataFrame, rest: int) -> DataFrame:
    """Narrow each open threshold to the bucket of ``2^rest`` hashes where its budget runs out.

    A bucket that holds a single hash ends the search before it.
    """
    limits = state.where("open").select("source", "low", "missing").alias("s")
    place = F.col("hash") - F.col("low")
    rows = documents.alias("d").join(limits, F.col("d.source").eqNullSafe(F.col("s.source"))).where(
        (place >= 0) & (place < 1 << (rest + _LEVEL_BITS)))
    buckets = rows.groupBy("d.source", F.shiftleft(F.shiftright("hash", rest), rest).alias("start")).agg(
        F.sum("size").alias("words"), F.max("missing").alias("budget"),
        (F.min("hash") < F.max("hash")).alias("several"),
    )
    before = F.sum("words").over(Window.partitionBy("source").orderBy("start")) - F.col("words")
    left = F.col("budget") - F.col("before")
    # The last bucket that starts within the budget either exceeds it or is the source's last.
    edges = buckets.withColumn("before", before).where(left >= 0).groupBy("source").agg(
        F.max_by(F.struct("start", "several", "words", left.alias("left")), "start").alias("edge")).alias("e")
    fits = F.col("edge.words") <= F.col("edge.left")
    low = F.when(fits, F.col("edge.start") + (1 << rest)).otherwise(F.col("edge.start"))
    missing = F.when(fits, F.col("edge.left") - F.col("edge.words")).otherwise(F.col("edge.left"))
    found = F.col("edge").isNotNull()
    return state.alias("s").join(edges, F.col("s.source").eqNullSafe(F.col("e.source")), "left").select(
        "s.source", "source_size", "target", "repeats",
        F.when(found, missing).otherwise(F.col("missing")).alias("missing"),
        F.when(found, low).otherwise(F.col("low")).cast("bigint").alias("low"),
        F.coalesce(~fits & F.col("edge.several"), F.lit(False)).alias("open"),
    )


def taken_once_more(size: Column, hash_: Column, rules: Column) -> Column:
    """Whether a rule takes one more copy of a document."""
    return F.exists(rules, lambda rule: size.between(rule["least"], rule["most"]) & (hash_ >= rule["low"]) & (hash_ < rule["high"]))


def copies(size: Column, hash_: Column, repeats: Column, rules: Column) -> Column:
    """How often the mix takes a document."""
    return repeats + taken_once_more(size, hash_, rules).cast("bigint")
