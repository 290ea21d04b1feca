"""Quality rules: plain counts, and how far a document's histograms are from its language's.

Each document gets two histograms: characters by class, and the commonest words of its language.
They are compared with the language's reference by Jensen-Shannon distance (0: equal, 1: nothing
in common). References are sums over all documents that pass the plain rules, one row for each
language known here. Everything is column expressions; texts never leave the scan's tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcost.llm.sized_joins import without_rows
from gridcost.session import new_run_dir

# The commonest function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "for", "on", "that", "with", "was", "it"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "que", "qui", "pour"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist"],
    "es": ["de", "la", "que", "el", "en", "los", "se", "del", "las", "un", "por", "con"],
}
OTHER = "other"
SPACE = " \\t-\\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
# Shorter documents have histograms too thin to judge.
MIN_WORDS_TO_COMPARE = 50
MAX_CHAR_DISTANCE = 0.33
# A text without any common word is 0.29 from its language's reference. Of the thresholds below
# that, this one agrees best with documents labelled good or bad.
MAX_WORD_DISTANCE = 0.25


# Character classes of the histogram; what is in none of them (mostly a-z) is a class of its own.
CLASSES = ["A-Z", "0-9", SYMBOLS, ".,;:!?'\"()\\-", "^\\x00-\\x7F"]

_DISTANCE = """
    sqrt(greatest(0D, aggregate(
        zip_with({p}, {q}, (a, b) -> named_struct('a', a / {p_sum}, 'b', b / {q_sum})), 0D,
        (s, x) -> s + IF(x.a > 0, x.a * log2(2 * x.a / (x.a + x.b)), 0D)
                    + IF(x.b > 0, x.b * log2(2 * x.b / (x.a + x.b)), 0D)) / 2))"""


def distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance of two columns of counts, 0 to 1; null if either is empty."""
    total = "nullif(aggregate({0}, 0D, (s, x) -> s + x), 0D)"
    return F.expr(_DISTANCE.format(p=p, q=q, p_sum=total.format(p), q_sum=total.format(q)))


def _only(chars: str) -> Column:
    """Number of characters of a class in ``rare``."""
    others = chars[1:] if chars[0] == "^" else f"^{chars}"
    return F.char_length(F.regexp_replace("rare", f"[{others}]+", "")).cast("long")


def _uses(i: int) -> Column:
    """How often the language's word number ``i`` is among the common words; null if it has fewer."""
    return (F.size("common") - F.size(F.array_remove("common", F.get("own", F.lit(i))))).cast("long")


def _words(text: Column) -> Column:
    """Words between white space; splitting at one plain character needs no regular expression."""
    for c in "\t\n\v\f\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def text_features(docs: DataFrame, id_col: str, text_col: str, lang_col: str | None) -> DataFrame:
    """Counts and histograms of every document; a null text has no words."""
    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    split = docs.select(
        F.col(id_col).alias("doc"),
        F.when(lang.isin(*COMMON_WORDS), lang).otherwise(OTHER).alias("lang"),
        _words(F.col(text_col).cast("string")).alias("words"),
        F.filter(F.split(F.col(text_col).cast("string"), "\n"), lambda x: x.rlike(f"[^{SPACE}]")).alias("lines"),
    ).withColumns({c: F.coalesce(c, F.array().cast("array<string>")) for c in ("words", "lines")})
    known = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    own = F.array().cast("array<string>")
    for name, ws in COMMON_WORDS.items():
        own = F.when(F.col("lang") == name, F.array(*map(F.lit, ws))).otherwise(own)
    counted = split.select(
        "doc",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.array_join("words", "").alias("chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.filter("words", lambda w: w.isin(known)).alias("common"),
        own.alias("own"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h1"),
    )
    # Hashes of windows of 2, 4 and 8 words, each from two of half the length.
    for half in (1, 2, 4):
        longer = F.expr(f"zip_with(h{half}, slice(h{half}, {half + 1}, size(h{half})), (a, b) -> xxhash64(a, b))")
        counted = counted.withColumn(f"h{2 * half}", longer).drop(f"h{half}")
    windows = counted.withColumn("h8", F.expr(f"slice(h8, 1, int(greatest(n_words - {WINDOW - 1}, 0)))"))
    # Only documents with a repeated window pay for finding where the repeats lie.
    placed = windows.withColumn(
        "placed",
        F.expr("IF(size(array_distinct(h8)) < size(h8), sort_array(transform(h8, (x, i) -> struct(x AS h, i AS i))), NULL)"),
    ).drop("h8")
    starts = placed.withColumn(
        "starts",
        F.expr(
            """sort_array(transform(
                filter(placed, (x, k) -> x.h <=> get(placed, k - 1).h OR x.h <=> get(placed, k + 1).h), x -> x.i))"""
        ),
    ).drop("placed")
    rest = F.col("n_words") - F.expr("aggregate(word_counts, 0L, (s, x) -> s + x)")
    return (
        starts.select(
            "doc",
            "lang",
            "n_words",
            F.char_length("chars").cast("long").alias("word_chars"),
            "n_dup_lines",
            F.expr(
                f"""coalesce(aggregate(transform(starts, (x, k) -> least({WINDOW}, coalesce(get(starts, k + 1) - x, {WINDOW}))),
                    0L, (s, x) -> s + x), 0L)"""
            ).alias("n_repeat_words"),
            F.filter(F.array(*map(_uses, range(max(map(len, COMMON_WORDS.values()))))), lambda n: n.isNotNull()).alias(
                "word_counts"
            ),
            F.regexp_replace("chars", "[a-z]+", "").alias("rare"),
        )
        .withColumn("class_counts", F.array(*map(_only, CLASSES)))
        .drop("rare")
        .withColumn("n_symbols", F.col("class_counts")[CLASSES.index(SYMBOLS)])
        .withColumn("words", F.concat("word_counts", F.array(rest)))
        .withColumn(
            "classes",
            F.concat("class_counts", F.array(F.expr("word_chars - aggregate(class_counts, 0L, (s, x) -> s + x)"))),
        )
        .drop("word_counts", "class_counts")
    )


def _references(features: DataFrame) -> DataFrame:
    """The median share of each histogram bar, for each known language.

    Medians are taken over the documents that pass the plain rules, so neither a few very long
    texts nor a large group of odd ones can move them far.
    """
    sizes = {"classes": len(CLASSES) + 1, "words": max(map(len, COMMON_WORDS.values())) + 1}
    whole = {"classes": "word_chars", "words": "n_words"}
    bars = [
        F.array(*(F.percentile_approx(F.get(c, F.lit(i)) / F.col(whole[c]), 0.5) for i in range(n))).alias(f"ref_{c}")
        for c, n in sizes.items()
    ]
    good = features.where(~F.col("base_failed")).groupBy("lang").agg(*bars)
    return good.withColumn("ref_words", F.filter("ref_words", lambda x: x.isNotNull()))


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang"
) -> DataFrame:
    """A row for each document with its counts, ``base_failed``, both distances and ``kept``.

    A document fails the plain rules with fewer than 20 words, or if more than 30 % of its words
    lie in windows of eight words found twice or more. Others are dropped if either histogram is
    too far from the language's reference; documents under ``MIN_WORDS_TO_COMPARE`` words, and
    word histograms of languages without a word list, are not compared. Null texts fail.
    """
    place = new_run_dir(docs.sparkSession, "quality")
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    text_features(docs, id_col, text_col, lang_col).withColumn("base_failed", F.expr(failed)).write.parquet(place)
    features = docs.sparkSession.read.parquet(place)
    compared = features.join(F.broadcast(_references(features)), "lang", "left").select(
        "*",
        distance("classes", "ref_classes").alias("char_distance"),
        F.when(F.col("lang") != OTHER, distance("words", "ref_words")).alias("word_distance"),
    )
    far = (F.col("n_words") >= MIN_WORDS_TO_COMPARE) & (
        (F.coalesce("char_distance", F.lit(0.0)) > MAX_CHAR_DISTANCE)
        | (F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE)
    )
    return compared.select(
        F.col("doc").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "char_distance",
        "word_distance",
        (~F.col("base_failed") & ~far).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang"
) -> DataFrame:
    """``docs`` without the rows that :func:`judge_quality` rejects; rows without an id stay.

    Rows that share an id are told apart by their texts and judged each for itself.
    """
    place = new_run_dir(docs.sparkSession, "low_quality")
    columns = [c for c in (id_col, text_col, lang_col) if c is not None]
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(*columns))
    rows = docs.select(key.alias("doc_id"), F.col(text_col).alias("text"), *([F.col(lang_col).alias("lang")] if lang_col else []))
    verdicts = judge_quality(rows.where("doc_id IS NOT NULL"), lang_col="lang" if lang_col else None)
    verdicts.where("NOT kept").select("doc_id").distinct().write.parquet(place)
    return without_rows(docs, key, docs.sparkSession.read.parquet(place))
