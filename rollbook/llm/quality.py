"""Quality rules: how far a document's histograms lie from its language's.

A document has two histograms: its characters by class (upper case, digits,
punctuation and symbols, white space, other letters) and its frequent short
words by word. Both are compared with the references of its language by
Jensen-Shannon distance (0 alike, 1 disjoint). Each of the two has a limit of its
own, set by the typical distance of the language's documents.
Documents below a minimum length have unstable histograms and are judged by the
base rules alone. Everything is SQL functions on one row at a time; only the
references need a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.common import WHITE_SPACE, let, stored, words

WINDOW = 8              # words in the windows that count as repeats, a power of two
COMMON_WORDS = 16       # reference words per language
COMMON_LENGTH = 5       # characters of a reference word at most
GAP = "  "              # between short words, so each can be counted with its spaces
MIN_WORDS = 50          # below this the histograms are not judged
SLACK = 0.25            # a limit's place between the typical distance (0) and disjoint (1)


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows that occur twice or more in the text."""
    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(pairs, lambda p: F.array_sort(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(p) - 1), lambda k: F.coalesce(
                F.get(p, k)["h"] == F.get(p, k - 1)["h"], F.lit(False)) | F.coalesce(
                F.get(p, k)["h"] == F.get(p, k + 1)["h"], F.lit(False))),
            lambda k: F.get(p, k)["i"])))
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.aggregate(
            places, start, lambda a, i: F.struct(
                i.alias("last"), (a["n"] + F.least(F.lit(window), i - a["last"])).alias("n")))["n"])

    def doubled(length: int) -> Callable[[Column], Column]:
        return lambda h: F.zip_with(h, F.slice(h, length + 1, F.size(h)),
                                    lambda x, y: F.xxhash64(x, y))

    # Hashes of 1, 2, 4, ... words, each from two hashes of half the length.
    hashes, length = F.transform(tokens, lambda w: F.xxhash64(w)), 1
    while length < window:
        hashes = let(hashes, doubled(length))
        length *= 2
    windows = F.slice(hashes, F.lit(1), F.size(tokens) - (window - 1))
    return F.when(F.size(tokens) < window, 0).otherwise(let(windows, covered))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures``: word counts, repeats and the two histograms' raw parts."""
    body = F.coalesce(F.col(text), F.lit(""))
    # All classes but lower-case letters are rare: count them in what is left without those.
    rare = F.regexp_replace(body, r"[\p{Ll}\s]+", "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")

    def count(rest: Column, pattern: str) -> Column:
        return F.regexp_count(rest, F.lit(pattern)).cast("long")

    def of(w: Column) -> Column:
        chars = F.char_length(F.array_join(w, "")).cast("long")
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            chars.alias("word_chars"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            let(rare, lambda x: F.struct(
                count(x, r"[#*$%&|<>]").alias("symbols"), count(x, r"\p{Lu}").alias("upper"),
                count(x, r"\p{Nd}").alias("digits"), count(x, r"[\p{P}\p{S}]").alias("marks")))
            .alias("rare"),
            (F.char_length(body) - chars).alias("space"),
            let(F.filter(w, lambda x: F.char_length(x) <= COMMON_LENGTH), lambda x: F.struct(
                F.size(x).alias("n"), F.lower(F.concat(
                    F.lit(GAP), F.array_join(x, GAP), F.lit(GAP))).alias("text"))).alias("short"))

    return docs.withColumn("measures", let(words(F.col(text)), of))


def _classes(m: Column) -> list[Column]:
    """Characters by class."""
    rare = [m["rare"][c] for c in ("upper", "digits", "marks")]
    return [*rare, m["space"], m["word_chars"] - rare[0] - rare[1] - rare[2]]


def fit_references(measured: DataFrame, lang: str = "lang") -> list[dict]:
    """Per language: shares of the character classes, its most frequent short
    words and their shares. Counts cover all rows with a language; words are
    counted per task before they are shuffled, and equal counts rank by word.
    """
    known = measured.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), "measures")
    counts = known.select("lang", F.explode(F.split(F.btrim("measures.short.text"), GAP)).alias("word")) \
        .where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "word"))).where(F.col("rank") <= COMMON_WORDS)
    top = ranked.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    sums = known.groupBy("lang").agg(
        F.array(*[F.sum(c) for c in _classes(F.col("measures"))]).alias("classes"),
        F.sum("measures.short.n").alias("n_short"))
    found = []
    for r in sums.join(top, "lang", "left").orderBy("lang").collect():
        shares = [w["n"] / max(1, r["n_short"]) for w in r["top"] or []]
        found.append({"lang": r["lang"], "classes": [c / max(1, sum(r["classes"])) for c in r["classes"]],
                      "words": [w["word"] for w in r["top"] or []], "shares": shares + [1 - sum(shares)]})
    return found


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms that each sum to 1."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / 2, F.lit(0.0)))


def _numbers(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def reference_distances(m: Column, lang: Column, references: list[dict]) -> Column:
    """An array of (lang, chars, words): how far a document's two histograms are from
    its language's; without a known language, from every language's."""
    chars = F.array(*[c / F.greatest(m["word_chars"] + m["space"], F.lit(1)) for c in _classes(m)])

    def to(ref: dict, classes: Column) -> Column:
        text, n = m["short"]["text"], F.greatest(m["short"]["n"], F.lit(1)).cast("double")

        def share(word: str) -> Column:
            spaced = f" {word} "
            rest = F.octet_length(F.replace(text, F.lit(spaced), F.lit("")))
            return (F.octet_length(text) - rest) / len(spaced.encode()) / n

        known = F.array(*[share(w) for w in ref["words"]])
        histogram = let(known, lambda k: F.concat(k, F.array(
            F.lit(1.0) - F.aggregate(k, F.lit(0.0), lambda a, x: a + x))))
        words_apart = _distance(histogram, _numbers(ref["shares"]))
        return F.struct(F.lit(ref["lang"]).alias("lang"), words_apart.alias("words"),
                        _distance(classes, _numbers(ref["classes"])).alias("chars"))

    if not references:
        return F.array().cast("array<struct<lang:string,words:double,chars:double>>")
    own = F
    for r in references:
        own = own.when(lang == r["lang"], F.array(to(r, chars)))
    return own.otherwise(let(chars, lambda c: F.array(*[to(r, c) for r in references])))


def fit_limits(compared: DataFrame, references: list[dict], min_words: int = MIN_WORDS,
               slack: float = SLACK) -> dict[str, tuple[float, float]]:
    """Per language the largest distances (characters, words) of a usual document,
    from the median distances of all its documents long enough to be judged.

    The limit for words stays below the distance of a text without any reference
    word, unless most documents of the language are such texts.
    """
    own = F.col("apart")[0]
    medians = (compared.where(F.col("lang").isNotNull() & (F.col("n_words") >= min_words)).groupBy("lang")
               .agg(*[F.percentile_approx(own[c], 0.5).alias(c) for c in ("chars", "words")]).collect())
    rest, found = {r["lang"]: r["shares"][-1] for r in references}, {}
    for r in medians:
        chars, common = (r[c] + slack * (1 - r[c]) for c in ("chars", "words"))
        q = rest[r["lang"]]
        none = math.sqrt((1 - q + math.log2(2 / (1 + q)) + (q * math.log2(2 * q / (1 + q)) if q > 0 else 0)) / 2)
        if common >= none and r["words"] < 0.9 * none:
            common = (r["words"] + none) / 2
        found[r["lang"]] = (chars, common)
    return found


def judge(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang",
          min_words: int = MIN_WORDS, slack: float = SLACK) -> DataFrame:
    """One row per input row: id, the measured counts, base_failed, distance (the mean
    of both histograms' to the nearest reference), kept.

    The base rules fail a text of under 20 words or with over 30 % of its words in
    repeated windows. Null texts count as empty. Rows without a language are
    compared with every language; with no references at all only the base rules hold.
    """
    measured = stored(with_measures(docs.select(
        F.col(id_column), F.col(lang).alias("lang"), F.col(text).alias("__text")), "__text")
        .select(id_column, "lang", "measures"), "quality-measures")
    references, m = fit_references(measured), F.col("measures")
    compared = stored(measured.select(
        id_column, "lang", *[m[c].alias(c) for c in ("n_words", "word_chars")],
        m["rare"]["symbols"].alias("n_symbols"), *[m[c].alias(c) for c in ("n_dup_lines", "n_repeat_words")],
        reference_distances(m, F.col("lang"), references).alias("apart")), "quality-distances")
    limits = fit_limits(compared, references, min_words, slack)

    def usual(d: Column) -> Column:
        found = F.lit(False)
        for code, (chars, common) in limits.items():
            found = found | (d["lang"] == code) & (d["chars"] <= chars) & (d["words"] <= common)
        return found

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    far = (F.col("n_words") >= min_words) & ~F.exists("apart", usual) if limits else F.lit(False)
    distance = F.array_min(F.transform("apart", lambda d: (d["chars"] + d["words"]) / 2))
    return compared.select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), distance.alias("distance"), (~failed & ~far).alias("kept"))
