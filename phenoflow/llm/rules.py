"""Quality rules: one threshold table, compiled into one Spark projection.

Every rule names a measure of the text and the range it must lie in.  Measures
and verdicts are native column expressions, so a document is judged where it is
read, without a shuffle.  A null text has no words; an empty table gives an
empty result; columns of the input other than the text play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was with as be by this are at from "
    "de la le les et des un une du en que qui est pour dans par sur au "
    "der die und das den von zu mit ist im dem nicht ein eine auf als auch "
    "el los las y del se por con no su para al lo es"
).split()

#: rule: (measure, least, most); None leaves that side open.
RULES = {
    "too_short": ("n_words", 20, None),
    "repeated_passages": ("repeat_ratio", None, 0.30),
    "symbols": ("symbol_ratio", None, 0.30),
    "word_length": ("mean_word_length", 2.0, 12.0),
    "stop_words": ("stop_word_ratio", 0.02, None),
    "repeated_lines": ("dup_line_ratio", None, 0.30),
}

_SPACE = r"[ \t-\r]+"
_WINDOW = 8


def _let(value: Column, use) -> Column:
    """`use(value)`, with the value computed once; plain columns are computed anew inside each lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside windows of eight that occur twice or more in the text."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (_WINDOW - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, _WINDOW)))

    def repeated_starts(placed: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(placed, i)["k"] == x["k"], F.lit(False))
        return F.array_sort(F.transform(F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def covered(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        return F.aggregate(
            _let(placed, repeated_starts),
            F.struct(F.lit(0).alias("sum"), F.lit(-_WINDOW).alias("at")),
            lambda a, i: F.struct((a["sum"] + F.least(F.lit(_WINDOW), i - a["at"])).alias("sum"), i.alias("at")),
            lambda a: a["sum"])

    count = lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys))
    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that rules can name: counts, means and ratios of each text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumns({
        "_words": F.filter(F.split(whole, _SPACE), lambda w: w != ""),
        "_lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^ \t-\r]")),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.regexp_replace(whole, _SPACE, "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeat_words(F.col("_words")).cast("long"),
        "_stops": F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS, *[w.capitalize() for w in STOP_WORDS], *[w.upper() for w in STOP_WORDS]) )),
        "_n_lines": F.size("_lines"),
    })
    words = F.greatest(F.col("n_words"), F.lit(1))
    return counted.withColumns({
        "repeat_ratio": F.col("n_repeat_words") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "mean_word_length": F.col("word_chars") / words,
        "stop_word_ratio": F.col("_stops") / words,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1)),
    }).drop("_words", "_lines", "_stops", "_n_lines")


def apply_rules(docs: DataFrame, rules: dict = RULES, text: str = "text") -> DataFrame:
    """Add the measures and `failed`, the names of the rules that a document breaks."""
    broken = []
    for name, (what, least, most) in rules.items():
        outside = F.lit(False)
        if least is not None:
            outside = outside | (F.col(what) < least)
        if most is not None:
            outside = outside | (F.col(what) > most)
        broken.append(F.when(outside, F.lit(name)))
    return measure(docs, text).withColumn("failed", F.array_compact(F.array(*broken)))
