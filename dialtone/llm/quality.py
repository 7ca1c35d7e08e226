"""Quality rules: simple counts over a text, and perplexity bands per language.

A text fails the base rules if it has few words or consists of repeated
passages.  The others are measured with the n-gram model of their language
(``ngram_model``).  A language's band reaches beyond the quartiles of its
documents' log perplexities by a multiple of their distance; texts below it
are degenerate, texts above it are not prose.  Each distinct perplexity counts
once, so that large groups of copies don't narrow a band.

The n-gram model sees spelling but not the order of words, which ``word_order``
compares with all other texts.  A text fails if its order is worse than chance
and below the band of its language, so languages without a fixed order lose
nothing.

Defined results: null and empty texts have no words and fail; null is a
language of its own; repeated rows get equal results; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.llm.ngram_model import KneserNey, language_models
from dialtone.llm.storage import stored
from dialtone.llm.texts import slices
from dialtone.llm.word_order import word_order

FEWEST_WORDS = 50
MOST_REPEATED = 0.5
WINDOW = 3
#: A band's reach beyond the quartiles, in multiples of their distance (in nats, and never taken as less than
#: LEAST_DISTANCE); short texts vary more, so SHORT over the root of their length is added.
REACH = 3.0
SHORT = 15.0
LEAST_DISTANCE = 0.02
#: As SHORT, for the mean over a text's pairs of words.
FEW_PAIRS = 30.0
SEPARATORS = " \t\n\v\f\r"
MARKS = "#*$%&|<>"
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs at least twice."""
    if len(words) <= WINDOW:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - WINDOW + 1
    windows = sum(codes[i:i + count] * MIXERS[i] for i in range(WINDOW))
    _, at, times = np.unique(windows, return_inverse=True, return_counts=True)
    again, inside = times[at] > 1, np.zeros(len(words), bool)
    for i in range(WINDOW):
        inside[i:i + count] |= again
    return int(inside.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SEPARATORS)]
    return len(lines) - len(set(lines))


def row_key() -> list[Column]:
    """What a verdict belongs to: rows that share an id may still differ in text or language."""
    return [F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
            F.xxhash64(F.col("text").cast("string")).alias("text_hash")]


def measured(docs: DataFrame, models: dict[str | None, KneserNey]) -> DataFrame:
    """``doc_id, lang, text_hash``, the five counts and ``log_perplexity`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                text = text or ""
                raw = text.encode("utf-8", "replace")
                words = raw.split()
                rows.append((len(words), len(text) - sum(map(text.count, SEPARATORS)), sum(map(text.count, MARKS)),
                             repeated_lines(text), repeated_words(words),
                             shared.value[lang].log_perplexity(raw) if raw else 0.0))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*map(part.column, names[:3]), *columns], names)

    kinds = [pa.int64()] * 5 + [pa.float64()]
    names = ["doc_id", "lang", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "log_perplexity"]
    return docs.select(*row_key(), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang string, text_hash long, n_words long, word_chars long, n_symbols long, "
             "n_dup_lines long, n_repeat_words long, log_perplexity double")


def different_texts(docs: DataFrame) -> DataFrame:
    """``lang, text_hash, text``: each text of a language once, without null and empty ones.

    Only texts that have copies are shuffled; the others are found by their hashes.
    """
    texts = docs.select(*row_key()[1:], F.col("text").cast("string")).where(F.length("text") > 0)
    copied = stored(texts.groupBy("lang", "text_hash").count().where("count > 1").select(
        F.col("lang").alias("copied_lang"), F.col("text_hash").alias("copied_hash")), "copied-texts")
    same = [F.col("lang").eqNullSafe(F.col("copied_lang")), F.col("text_hash") == F.col("copied_hash")]
    once = texts.join(copied, same, "left_semi").dropDuplicates(["lang", "text_hash"])
    return texts.join(copied, same, "left_anti").unionByName(stored(once, "texts-with-copies"))


def quartiles(scores: DataFrame) -> DataFrame:
    """``band_lang`` with quartiles of each language: of its distinct log perplexities, and of its texts' word order."""
    def band(name: str, low: str, high: str) -> DataFrame:
        found = scores.select("lang", name).distinct().groupBy("lang").agg(
            F.percentile_approx(name, [0.25, 0.75], 10_000).alias("q"))
        return found.select(F.col("lang").alias(f"{low}_lang"), F.col("q")[0].alias(low), F.col("q")[1].alias(high))

    return band("log_perplexity", "low", "high").join(
        band("word_order", "low_order", "high_order"), F.col("low_lang").eqNullSafe(F.col("low_order_lang"))).select(
        F.col("low_lang").alias("band_lang"), "low", "high", "low_order", "high_order")


def judge_quality(docs: DataFrame, reach: float = REACH) -> DataFrame:
    """The counts of every document with ``perplexity``, ``word_order``, ``base_failed`` and ``kept``."""
    texts = different_texts(docs)
    scores = measured(docs, language_models(texts)).withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS) | (
        F.col("n_repeat_words") > F.col("n_words") * MOST_REPEATED))
    order = word_order(texts).withColumnRenamed("text_hash", "order_hash")
    scores = scores.join(order, (F.xxhash64("lang") == F.col("lang_hash")) & (F.col("text_hash") == F.col("order_hash")),
                         "left").drop("lang_hash", "order_hash").fillna(0, ["n_pairs", "word_order"])
    scores = stored(scores, "quality-scores")
    bands = stored(quartiles(scores.where(~F.col("base_failed"))), "quality-bands")

    def margin(low: str, high: str, short: float, length: str) -> Column:
        return F.greatest(F.col(high) - F.col(low), F.lit(LEAST_DISTANCE)) * (
            F.lit(reach) + F.lit(short) / F.sqrt(F.greatest(length, F.lit(1))))

    spelling = margin("low", "high", SHORT, "word_chars")
    within = F.col("log_perplexity").between(F.col("low") - spelling, F.col("high") + spelling) & (
        F.col("word_order") >= F.least(F.col("low_order") - margin("low_order", "high_order", FEW_PAIRS, "n_pairs"),
                                       F.lit(0)))
    return (scores.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
                  .select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          F.exp("log_perplexity").alias("perplexity"), "word_order", "base_failed",
                          (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"), "text_hash"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    Each row follows its own verdict, also where ids are null or repeat with other texts.
    """
    rejected = judge_quality(docs).where(~F.col("kept")).select(F.struct("doc_id", "lang", "text_hash").alias("rejected"))
    rows = docs.select(F.struct("*").alias("doc"), F.struct(*row_key()).alias("key"))
    same = [F.col(f"key.{name}").eqNullSafe(F.col(f"rejected.{name}")) for name in ("doc_id", "lang", "text_hash")]
    return rows.join(rejected, same, "left_anti").select("doc.*")
