"""Quality verdicts on documents from a table of thresholds.

Each rule bounds one measure of a text: its length in words, its mean word
length, symbols, exclamation marks or shouted words per word, the share of
stop words, words repeated on the spot, and lines or passages that repeat.
Rules on word length and stop words suit languages in Latin script and pass
texts in others.
``judge`` compiles the table into one projection, so a document is judged in
the task that reads it and nothing is shuffled.

Missing texts count as empty; an empty text fails ``min_words``.  Repeated
rows are judged alike, and columns of the input that share a name with a
measure are not touched: the result holds only the columns named in ``keep``
and the measures.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.words import words

#: Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "it", "that", "for", "with", "as", "was", "on", "by",
    "der", "die", "das", "und", "ist", "in", "den", "von", "zu", "mit", "ein", "eine", "nicht", "auf",
    "le", "la", "les", "de", "des", "et", "un", "une", "en", "que", "pour", "dans", "est",
    "el", "los", "las", "y", "del", "por", "con", "para", "se", "es", "una",
)

#: Words in a passage that counts as repeated when it occurs again.
PASSAGE = 5


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie in [low, high]; texts under ``from_words`` words pass, and with ``latin`` those in other scripts."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0
    latin: bool = False

    def holds(self) -> Column:
        value, ok = F.col(self.measure), F.lit(True)
        if self.low is not None:
            ok = ok & (value >= self.low)
        if self.high is not None:
            ok = ok & (value <= self.high)
        if self.latin:
            ok = ok | (F.col("foreign_per_word") > 0.5)
        return ok | (F.col("n_words") < self.from_words)


#: Rules on which every verdict rests; the rest refine it.
BASE_RULES = (
    Rule("min_words", "n_words", low=10),
    Rule("repeated_passages", "repeat_percent", high=20),
)

RULES = (
    Rule("word_length", "mean_word_chars", low=2.0, high=15.0, latin=True),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("exclamations", "exclamations_per_word", high=0.3),
    Rule("shouting", "shouted_per_word", high=0.3),
    Rule("stop_words", "stop_word_share", low=0.005, from_words=200, latin=True),
    Rule("stuttering", "stutter_share", high=0.3),
    Rule("repeated_lines", "dup_line_share", high=0.4),
)


def repeated_words(tokens: Column) -> Column:
    """Words inside passages of ``PASSAGE`` words that occur at least twice in the text."""
    last = F.size(tokens) - PASSAGE
    passages = F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(PASSAGE)])),
    ).otherwise(F.array().cast("array<bigint>"))
    return passages


def _covered(passages: Column) -> Column:
    """How many words the repeated ones among the hashed ``passages`` cover."""
    ordered = F.sort_array(F.transform(passages, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def starts(found: Column) -> Column:
        twice = F.filter(
            F.transform(
                found,
                lambda x, i: F.when(
                    (x["h"] == F.get(found, i - 1)["h"]) | (x["h"] == F.get(found, i + 1)["h"]), x["at"]
                ),
            ),
            lambda at: at.isNotNull(),
        )
        return F.sort_array(twice)

    # One-element arrays bind an intermediate result to a name, so it is worked out once.
    at = F.flatten(F.transform(F.array(ordered), starts))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        at,
        none,
        lambda seen, s: F.struct(
            (s + PASSAGE).alias("end"), (seen["n"] + s + PASSAGE - F.greatest(s, seen["end"])).alias("n")
        ),
        lambda seen: seen["n"],
    )


def measure(documents: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The measures that the rules read, beside the columns in ``keep``."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = documents.select(
        *keep,
        words(body).alias("_words"),
        lines.alias("_lines"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit("!")).alias("_exclamations"),
        F.regexp_count(body, F.lit(r"\p{Lu}{2,}")).alias("_shouted"),
        # Stretches of letters outside the Latin script.
        F.regexp_count(body, F.lit(r"[\p{L}&&[^\p{IsLatin}]]+")).alias("_foreign"),
    )
    counted = read.select(
        *keep,
        "n_symbols", "_exclamations", "_shouted", "_foreign", "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").alias("_n_lines"),
        repeated_words(F.col("_words")).alias("_passages"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS))))).alias("_stop"),
        F.size(F.filter("_words", lambda w, i: (i > 0) & (w == F.get(F.col("_words"), i - 1)))).alias("_stutter"),
    )
    repeats = F.when(F.size(F.array_distinct("_passages")) == F.size("_passages"), F.lit(0)).otherwise(
        _covered(F.col("_passages"))
    )
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return counted.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        repeats.cast("long").alias("n_repeat_words"),
        "_exclamations", "_shouted", "_foreign", "_stop", "_stutter", "_n_lines",
    ).select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (100 * per_word("n_repeat_words")).alias("repeat_percent"),
        per_word("word_chars").alias("mean_word_chars"),
        per_word("n_symbols").alias("symbols_per_word"),
        per_word("_exclamations").alias("exclamations_per_word"),
        per_word("_shouted").alias("shouted_per_word"),
        per_word("_foreign").alias("foreign_per_word"),
        per_word("_stop").alias("stop_word_share"),
        per_word("_stutter").alias("stutter_share"),
        (F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1))).alias("dup_line_share"),
    )


def judge(
    documents: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    base: Sequence[Rule] = BASE_RULES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Every document with its measures, ``base_failed``, ``kept`` and the names of the ``failed_rules``."""
    failed = F.array_compact(F.array(*[F.when(~r.holds(), F.lit(r.name)) for r in (*base, *rules)]))
    base_ok = F.lit(True)
    for rule in base:
        base_ok = base_ok & rule.holds()
    return (
        measure(documents, keep, text)
        .withColumn("base_failed", ~base_ok)
        .withColumn("failed_rules", failed)
        .withColumn("kept", F.size("failed_rules") == 0)
    )
