"""Quality rules: repetition and length, then divergence from language references.

A document's histogram of character classes and its histogram of common words are
compared with references of each language by Jensen-Shannon distance. The references
are averages over all documents of a language, so they follow the corpus. Every language
has one, however rare. A document passes if its histograms are close to those of at least
one language; each comparison needs a minimum length, below which it does not speak
against a document.

A null text counts as empty: no words, so the base rule fails. Every input row gives one
output row. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.config import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is it that for was are with on be this by from or as at "
    "der die das und ist von nicht mit den ein eine zu im sich auf für des dem als auch "
    "le la les et des est un une du que dans qui par pour sur avec au en de ne "
    "el los las y del se con por su una al lo más como es para no o si mi"
)
# Classes of characters; the others are white space, and letters that are not capitals.
CLASSES = ("[A-ZÀ-ÖØ-Þ]+", "[0-9]+", r"[.,;:'\"()?!-]+", r"[#*$%&|<>@^~=+/\\_{}\[\]]+")

# Languages whose references are written into the plan, at most; it grows with each.
MAX_CONSTANTS = 100


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for an empty or null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def _histograms(docs: DataFrame) -> DataFrame:
    """Word statistics, then shares of character classes and of common words."""
    common = sorted(set(COMMON_WORDS.split()))
    text = F.coalesce("text", F.lit(""))
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    d = docs.select("doc_id", lang.alias("lang"), text.alias("text"), words_of(F.col("text")).alias("w"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    windows = F.when(F.size("w") >= 5, F.transform(F.sequence(F.lit(0), F.size("w") - 5), lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(5)])))
    d = d.select(
        "doc_id", "lang", "text",
        F.size("w").cast("bigint").alias("n_words"),
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        windows.alias("windows"),
        F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda x: x.isin(common)).alias("c"),
        F.length("text").alias("n"),
        F.array(*[F.length("text") - F.length(F.regexp_replace("text", c, "")) for c in CLASSES]).alias("classes"),
    )
    # Positions are sorted by window, so equal windows stand side by side.
    placed = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    d = d.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        placed.alias("p"),
        F.size("c").alias("n_common"),
        F.transform(F.array_distinct("c"), lambda x: F.struct(x.alias("word"), (F.size("c") - F.size(F.array_remove("c", x))).alias("n"))).alias("commons"),
        F.concat("classes", F.array(F.col("n") - F.col("word_chars"))).alias("classes"),
    )
    d = d.withColumn("classes", F.concat("classes", F.array(F.col("n") - F.aggregate("classes", F.lit(0).cast("bigint"), lambda a, x: a + x))))
    twice = F.filter("p", lambda x, i: (F.get(F.col("p"), i - 1)["h"] == x["h"]) | (F.get(F.col("p"), i + 1)["h"] == x["h"]))
    d = d.withColumn("at", F.sort_array(F.transform(twice, lambda x: x["i"])))
    # A window covers five words, less where the next repeated window begins earlier.
    covered = F.aggregate(
        "at",
        F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(-5).alias("last")),
        lambda s, i: F.struct((s["sum"] + F.least(F.lit(5), i - s["last"])).alias("sum"), i.alias("last")),
    )["sum"]
    return d.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint"))).drop("p", "at")


def _js_terms(p: Column, q: Column) -> Column:
    """What one entry adds to twice the Jensen-Shannon divergence (base 2)."""
    return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0) + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)


def _distance(twice: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), twice / 2))


def _class_distance(reference: list[Column]) -> Column:
    """Distance (0 to 1) of the class histogram from a language's."""
    return _distance(sum(_js_terms(F.col("classes")[i] / F.col("n"), q) for i, q in enumerate(reference)))


def _word_distance(shares: Column) -> Column:
    """Distance of the common-word histogram from a language's.

    A reference word that the document lacks adds its whole share, so only the
    document's own words are looked up."""

    def add(total: Column, w: Column) -> Column:
        p, q = w["n"] / F.col("n_common"), F.coalesce(F.try_element_at(shares, w["word"]), F.lit(0.0))
        return total + _js_terms(p, q) - q

    return _distance(F.aggregate("commons", F.lit(1.0), add))


def apply_quality_rules(
    docs: DataFrame,
    max_class_distance: float = 0.3,
    max_word_distance: float = 0.7,
    min_chars: int = 200,
    min_common: int = 25,
) -> DataFrame:
    """Statistics and verdict per document.

    ``base_failed``: fewer than 10 words, or over a fifth of the words lie in five-word
    windows that occur more than once. ``class_distance`` and ``word_distance`` are to the
    nearest language reference, null below ``min_chars`` characters or ``min_common``
    common words. ``kept``: neither the base rule nor a distance speaks against it.
    """
    h = cut_lineage(_histograms(docs), "quality-histograms")
    long_enough, worded = F.col("n") >= min_chars, F.col("n_common") >= min_common
    n_classes = len(CLASSES) + 2
    mean = F.array(*[F.avg(F.when(long_enough, F.col("classes")[i] / F.col("n"))) for i in range(n_classes)])
    by_lang = h.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"), F.count_if(long_enough).alias("long"), F.count_if(worded).alias("worded"), mean.alias("mean"))
    words = h.filter(worded).select("lang", "n_common", F.explode("commons").alias("w"))
    words = words.groupBy("lang", "w.word").agg(F.sum(F.col("w.n") / F.col("n_common")).alias("share"))
    # Frequent languages become constants of the plan; the others are compared from a table.
    largest = by_lang.orderBy(F.desc("docs"), "lang").limit(MAX_CONSTANTS).collect()
    total = sum(r["docs"] for r in largest)
    frequent = [r for r in largest if 100 * r["docs"] >= total]
    is_frequent = F.col("lang").isin([r["lang"] for r in frequent])
    shares = words.filter(is_frequent).orderBy("lang", "word").collect()
    classes = [_class_distance([F.lit(q) for q in r["mean"]]) for r in frequent if r["long"]]
    commons = [
        _word_distance(F.create_map(*[F.lit(x) for w in shares if w["lang"] == r["lang"] for x in (w["word"], w["share"] / r["worded"])]))
        for r in frequent if r["worded"]
    ]
    if len(frequent) < len(largest) or len(largest) == MAX_CONSTANTS:
        maps = words.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias("shares"))
        rare = by_lang.filter(~is_frequent).join(maps, "lang", "left").select(
            F.when(F.col("long") > 0, F.col("mean")).alias("mean"),
            F.transform_values("shares", lambda _, share: share / F.col("worded")).alias("shares"),
        )
        h = h.crossJoin(F.broadcast(rare.agg(F.collect_list(F.struct("mean", "shares")).alias("rare"))))
        each = lambda distance: F.array_min(F.transform("rare", distance))
        classes.append(each(lambda r: F.when(r["mean"].isNotNull(), _class_distance([r["mean"][i] for i in range(n_classes)]))))
        commons.append(each(lambda r: F.when(r["shares"].isNotNull(), _word_distance(r["shares"]))))

    def nearest(distances: list[Column], enough: Column) -> Column:
        return F.when(enough, F.array_min(F.array(*distances))) if distances else F.lit(None).cast("double")

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    out = h.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        nearest(classes, long_enough).alias("class_distance"),
        nearest(commons, worded).alias("word_distance"),
    )
    near = (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    return out.withColumn("kept", ~F.col("base_failed") & near)
