"""Find licence notices in texts by the Dice coefficient of word bigrams.

Texts and notices are normalised to lower-case words, so line ends and comment marks do not
matter, and a notice may stand anywhere in a text. Windows of the text are held against the
notices they share bigrams with. A window starts and ends with a shared bigram and is at most
``(2 - d) / d`` times as long as the notice, for a least coefficient of ``d``; it matches when
twice the common bigrams reach ``d`` of the bigrams of both. A shared bigram counts once,
every other one each time it occurs. A notice needs ``d / (2 - d)`` of its bigrams
within that length, which rules out most places before any window is cut.

Licences are often worded alike. A notice with a number, such as a version, matches only where
the number stands too, and of overlapping windows only the one that fits best counts: the
one with the most common bigrams after taking off those that only one side has.

Everything is plain DataFrame functions. Defined results: null and empty texts, and
texts of one word, have no notice. Repeated rows give the same notices once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_DICE = 0.8
#: The notices' bigrams are sent to every task.
MOST_NOTICE_BIGRAMS = 200_000


def with_bigrams(rows: DataFrame, text: str) -> DataFrame:
    """Add ``words`` and ``pairs``, the hashes of all pairs of neighbouring words in the order of the text."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    pairs = F.zip_with("words", following, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return rows.withColumn("words", words).withColumn("pairs", F.array_compact(pairs))


def scan(
    documents: DataFrame, notices: dict[str, list[str]], doc_id: str = "doc_id", text: str = "text",
    least_dice: float = LEAST_DICE,
) -> DataFrame:
    """One row per document and licence: the best ``dice`` and the ``notice`` it belongs to."""
    rows = [(name, notice) for name, texts in notices.items() for notice in texts]
    known = with_bigrams(documents.sparkSession.createDataFrame(rows, "license string, notice string"), "notice")
    total = known.agg(F.sum(F.size("pairs"))).first()[0]
    if not rows or not 0 < total <= MOST_NOTICE_BIGRAMS:
        raise ValueError(f"notices need between 1 and {MOST_NOTICE_BIGRAMS} word bigrams")

    shrink = least_dice / (2 - least_dice)
    notice_size = F.size(F.array_distinct("pairs"))
    numbered = F.filter("pairs", lambda _, i: F.get(F.col("words"), i + 1).rlike("[0-9]"))
    known = known.select(
        "license", "notice", F.array_distinct(numbered).alias("numbered"), notice_size.alias("notice_size"), F.ceil(notice_size * shrink - 1e-9).cast("int").alias("fewest"),
        F.floor(F.size("pairs") / shrink + 1e-9).cast("int").alias("longest"), F.array_distinct("pairs").alias("pairs"))
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = (
        with_bigrams(texts.withColumn("text_hash", F.xxhash64("text")), "text")
        .select("doc_id", "text_hash", F.posexplode("pairs").alias("place", "pair"))
        .join(F.broadcast(known.select("notice", F.explode("pairs").alias("pair"))), "pair")
        .groupBy("doc_id", "text_hash", "notice").agg(F.array_sort(F.collect_set(F.struct("place", "pair"))).alias("shared"))
        .join(F.broadcast(known.drop("pairs")), "notice")
    )
    return (
        _best_of_overlapping(_windows(shared).where(F.col("dice") >= least_dice))
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("dice", "notice")).alias("best"))
        .select("doc_id", "license", "best.dice", "best.notice")
    )


def _windows(shared: DataFrame) -> DataFrame:
    """All windows that hold enough shared bigrams, each with its ``dice``."""
    def is_dense(near: Column) -> Column:
        return F.get(near, F.col("fewest") - 1)["place"] - near[0]["place"] < F.col("longest")

    starts = F.transform("shared", lambda _, i: F.slice("shared", i + 1, F.col("longest")))
    ends = F.sequence("fewest", F.size("near"))
    length = F.get("near", F.col("count") - 1)["place"] - F.col("near")[0]["place"] + 1
    common = F.array_distinct(F.slice("near.pair", 1, F.col("count")))
    size = F.col("length") - F.col("count") + F.size("common")
    return (
        shared.where(F.size("shared") >= F.col("fewest"))
        .withColumn("near", F.explode(F.filter(starts, is_dense))).drop("shared")
        .withColumn("count", F.explode(ends))
        .withColumn("length", length).where("length <= longest")
        .withColumn("common", common).where(F.size(F.array_except("numbered", "common")) == 0)
        .withColumn("size", size)
        .select(
            "doc_id", "text_hash", "license", "notice", F.col("near")[0]["place"].alias("first"),
            (F.col("near")[0]["place"] + F.col("length") - 1).alias("last"),
            (F.size("common") * 2 / (F.col("size") + F.col("notice_size"))).alias("dice"),
            (F.size("common") * 3 - F.col("size") - F.col("notice_size")).alias("fit"))
    )


def _best_of_overlapping(windows: DataFrame) -> DataFrame:
    """Take the windows of each text from the best fit down, leaving out those that overlap a taken one."""
    text = ["doc_id", "text_hash"]
    best = windows.groupBy(*text, "notice", "license", "first").agg(
        F.max(F.struct("fit", "dice", "last")).alias("best")).select(*text, "notice", "license", "first", "best.*")
    # Windows before and after a gap cannot overlap, so each run of windows is settled on its own.
    in_order = Window.partitionBy(*text).orderBy("first", "last", "notice")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = best.withColumn("new", F.when(F.col("first") <= reached, 0).otherwise(1)).withColumn("run", F.sum("new").over(in_order))
    window = F.struct((-F.col("fit")).alias("misfit"), "first", "last", "license", "notice", "dice")

    def take(taken: Column, new: Column) -> Column:
        overlaps = F.exists(taken, lambda old: (old["first"] <= new["last"]) & (new["first"] <= old["last"]))
        return F.when(overlaps, taken).otherwise(F.array_append(taken, new))

    return (
        runs.groupBy(*text, "run").agg(F.array_sort(F.collect_list(window)).alias("windows"))
        .select("doc_id", F.inline(F.aggregate("windows", F.slice("windows", 1, 0), take)))
    )
