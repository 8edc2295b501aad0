"""Rule-based text quality: counts, repetition and distance from the language.

A document first has to pass plain counts.  It is then compared with the
corpus's own picture of its language: how characters spread over classes, and
how often each common word occurs.  Menus, shouting and symbol noise differ
from running text in one or the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm.tables import WORD, read_table, stage_compressed, text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
#: Frequent function words by language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for"),
    "fr": ("de", "la", "le", "les", "et", "des", "que", "un"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "un"),
}
_LISTED = len(COMMON_WORDS["en"])
#: Below this share of listed words, a text may be in another language or avoid them.
RARE_PERCENT = 15
#: Character classes counted beside the rest (mostly lower-case letters).
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": r"[.,;:]", "mark": r"[^\p{L}\p{M}\p{Nd}\s.,;:]"}


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Windows are hashed and sorted with their positions, so that equal ones
    are neighbours.  Texts without equal windows skip the sort.
    """
    n = F.size(words)
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    pairs = F.zip_with(F.slice(hashes, F.lit(1), n - 2), F.slice(hashes, F.lit(2), n - 2),
                       lambda a, b: F.xxhash64(a, b))
    return F.when(n >= 3, F.zip_with(pairs, F.slice(hashes, F.lit(3), n - 2),
                                     lambda a, b: F.xxhash64(a, b)))


def _covered(windows: Column) -> Column:
    """Number of words covered by windows that have an equal."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    n = F.size(windows)
    equal = F.flatten(F.filter(F.zip_with(
        F.slice(placed, F.lit(1), n - 1), F.slice(placed, F.lit(2), n - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))), lambda x: x.isNotNull()))
    places = F.sort_array(F.array_distinct(equal))
    # each window adds the words that the window before it does not reach
    return F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a["n"])


def _ranked_counts(words: Column, n: int) -> Column:
    """How often the text's own ``n`` most frequent words occur, largest first."""
    placed = F.transform(F.sort_array(F.transform(words, lambda w: F.xxhash64(w))),
                         lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    following = F.slice(placed, F.lit(2), F.size(words) - 1)
    # equal words are neighbours: each ends where the next one differs
    ends = F.filter(F.zip_with(placed, following, lambda a, b: F.when(b.isNull() | (a["h"] != b["h"]), a["i"] + 1)),
                    lambda end: end.isNotNull())
    counts = F.filter(F.zip_with(ends, F.concat(F.array(F.lit(0)), ends), lambda a, b: a - b), lambda c: c.isNotNull())
    top = F.slice(F.sort_array(counts, asc=False), 1, n)
    return F.concat(top, F.array_repeat(F.lit(0), n - F.size(top)))


def _occurrences(words: Column, word: str) -> Column:
    return F.size(F.filter(words, lambda w: w == word))


def measure(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of counts per document; a NULL text has none of anything.

    Besides the counts, ``classes`` holds characters per class and ``common``
    the occurrences of every common word.
    """
    text = F.col("text")
    all_common = sorted({w for words in COMMON_WORDS.values() for w in words})
    base = df.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    split = base.select(
        "doc_id",
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"),
                 lambda line: F.length(F.ltrim(line, F.lit(WHITE_SPACE))) > 0).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.array(*[F.regexp_count(text, F.lit(c)) for c in CLASSES.values()]).alias("classes"))
    counted = split.select(
        "doc_id", "n_symbols", "classes",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("windows"),
        F.filter("words", lambda w: w.isin(all_common)).alias("hits"), "words")
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(F.size("windows") > F.size(F.array_distinct("windows")), _covered(F.col("windows")))
        .otherwise(0).cast("long").alias("n_repeat_words"),
        F.concat("classes", F.array((F.col("word_chars") - F.aggregate(
            "classes", F.lit(0), lambda a, x: a + x)).cast("int"))).alias("classes"),
        F.create_map(*[x for word in all_common for x in (
            F.lit(word), _occurrences(F.col("hits"), word))]).alias("common"),
        # needed only where the listed words are rare
        F.when((F.col("n_words") > 0) & (100 * F.size("hits") < RARE_PERCENT * F.col("n_words")),
               _ranked_counts(F.col("words"), _LISTED)).alias("ranked"))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum, each count raised a little so that a
    class that never occurs keeps the distance finite."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x + 0.01)
    return F.transform(counts, lambda x: (x + 0.01) / total)


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two share arrays: 0 (equal) to 1."""
    terms = F.zip_with(p, q, lambda a, b: a * F.log2(2 * a / (a + b)) + b * F.log2(2 * b / (a + b)))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)) / 2)


def _with_language(measured: DataFrame) -> DataFrame:
    """Add the language whose common words fill most of the text, their
    histogram, and the share of all words that they are."""
    def histogram(words) -> Column:
        return F.array(*[F.col("common")[w] for w in words])

    def total(words) -> Column:
        return sum((F.col("common")[w] for w in words), F.lit(0))

    best = F.greatest(*[F.struct(total(words).alias("hits"), F.lit(language).alias("language"),
                                 histogram(words).alias("histogram"))
                        for language, words in COMMON_WORDS.items()])
    return measured.withColumn("_best", best).select(
        "*", F.when(F.col("_best.hits") > 0, F.col("_best.language")).alias("language"),
        F.concat("_best.histogram", F.array((F.col("n_words") - F.col("_best.hits")).cast("int")))
        .alias("words")).drop("_best", "common")


def judge(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_words: int = 50,
          max_repeat_percent: int = 50, max_class_distance: float = 0.16,
          max_word_distance: float = 0.3, max_rank_distance: float = 0.14) -> DataFrame:
    """Judge every document by its counts and by its distance from its language.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` % of them in repeated three-word windows.  Short
    texts have histograms too thin to compare, so the distances decide only
    on texts that pass.  The reference of a language holds the median shares of
    all its documents that pass, which long or odd texts don't move.

    Running text in any language leans on a few words.  A text with hardly any
    listed word is therefore also compared by how often its own most frequent
    words occur, whatever they are, with how the listed ones are spread.  Lists
    of words fail both.  ``kept`` needs the distance of characters and one of the
    two distances of words within bounds.

    NULL and empty texts have no words and fail; repeated rows are judged
    alike; an empty table gives no rows.
    """
    measured = stage_compressed(_with_language(measure(df, id_col, text_col)).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))), "measures")
    measured = measured.withColumn("spread", F.concat(
        F.sort_array(F.slice("words", 1, _LISTED), asc=False), F.slice("words", _LISTED + 1, 1)))
    sizes = {"classes": len(CLASSES) + 1, "words": _LISTED + 1, "spread": _LISTED + 1}
    references = (
        measured.filter(~F.col("base_failed") & F.col("language").isNotNull())
        .select("language", *[_shares(F.col(c)).alias(c) for c in sizes]).rollup("language")
        .agg(*[F.array(*[F.percentile_approx(F.col(c)[i], 0.5) for i in range(n)])
               .alias(f"all_{c}") for c, n in sizes.items()]))
    # one row per language of COMMON_WORDS and one for all
    references = references.withColumnRenamed("language", "reference")
    own = F.concat("ranked", F.array((F.col("n_words") - F.aggregate("ranked", F.lit(0), lambda a, x: a + x)).cast("int")))
    compared = measured.join(F.broadcast(references), F.col("language").eqNullSafe(F.col("reference")), "left").select(
        "*", divergence(_shares(F.col("classes")), _shares(F.col("all_classes"))).alias("class_distance"),
        divergence(_shares(F.col("words")), _shares(F.col("all_words"))).alias("word_distance"),
        F.when(F.col("ranked").isNotNull(), divergence(_shares(own), _shares(F.col("all_spread")))).alias("rank_distance"))
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("class_distance") <= max_class_distance)
         & ((F.col("word_distance") <= max_word_distance)
            | F.coalesce(F.col("rank_distance") <= max_rank_distance, F.lit(False)))).alias("kept"),
        "language", "class_distance", "word_distance", "rank_distance")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the quality rules to every document."""
    return judge(read_table(spark, source_dir, "documents"))
