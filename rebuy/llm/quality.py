"""Quality rules for documents, in built-in Spark functions only.

Base rules count words, symbols, repeated lines and repeated passages.  A
language score then compares each document with trusted text: hashed word
n-grams are counted in trusted documents and in the whole corpus, every
n-gram bucket gets the log-likelihood ratio of the two multinomials, and a
document's score is their sum over its n-grams divided by its length.  One half
of the trusted documents fits the weights; a low quantile of the other half's
scores is the threshold that every document has to reach.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Buckets of the hashed n-grams.
BUCKETS = 1 << 16
# Expected count at which a bucket's ratio is half believed.
PRIOR_COUNT = 20.0
# A score is divided by the n-grams plus so many neutral ones, so that a short
# document needs as clear a case as a long one.
NEUTRAL_GRAMS = 50
# Share of trusted documents that the score may reject.
TRUSTED_LOSS = 0.002

_WORDS, _HASHES, _PAIRS, _FOURS, _EIGHTS = "_words", "_hashes", "_pairs", "_fours", "_eights"
_INNER = [_WORDS, _HASHES, _PAIRS, _FOURS, _EIGHTS]

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _joined(hashes: str, apart: int) -> Column:
    """Hashes of each element with the one ``apart`` places later."""
    return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - apart, F.lit(0))),
                       lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))


def _repeated_words(windows: str) -> Column:
    """Words covered by windows that occur at least twice, given window hashes."""

    def covered(s: Column) -> Column:
        last = F.size(s) - 1
        twice = F.filter(F.sequence(F.lit(0), last), lambda j: (
            ((j > 0) & (F.get(s, j - 1)["h"] == F.get(s, j)["h"]))
            | ((j < last) & (F.get(s, j + 1)["h"] == F.get(s, j)["h"]))))
        places = F.array_sort(F.transform(twice, lambda j: F.get(s, j)["i"]))
        start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda acc, p: F.struct(
            (acc["n"] + p + WINDOW_WORDS - F.greatest(acc["end"], p)).alias("n"),
            (p + WINDOW_WORDS).alias("end")), lambda acc: acc["n"])

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint"))
            .otherwise(_bind(F.sort_array(placed), covered)))


def _with_words(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return docs.withColumn(_WORDS, words)


def _with_grams(docs: DataFrame) -> DataFrame:
    """Adds word hashes and word-pair hashes to documents with words."""
    hashed = docs.withColumn(_HASHES, F.transform(_WORDS, lambda w: F.xxhash64(w)))
    return hashed.withColumn(_PAIRS, _joined(_HASHES, 1))


def measure(docs: DataFrame) -> DataFrame:
    """Adds the base counts of every document, and its n-grams for scoring.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside 8-word windows that occur at least twice).
    A missing text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda l: F.trim(l, F.lit(" \t\n\x0b\f\r")) != "")
    counted = (_with_words(docs.drop(*MEASURES, *_INNER))
               .withColumn("n_words", F.size(_WORDS).cast("bigint"))
               .withColumn("word_chars", F.length(F.array_join(_WORDS, "")).cast("bigint"))
               .withColumn("n_symbols", (F.size(F.split(text, SYMBOLS)) - 1).cast("bigint"))
               .withColumn("n_dup_lines", _bind(lines, lambda l: (
                   F.size(l) - F.size(F.array_distinct(l))).cast("bigint"))))
    windows = (_with_grams(counted).withColumn(_FOURS, _joined(_PAIRS, 2))
               .withColumn(_EIGHTS, _joined(_FOURS, 4)))
    return (windows.withColumn("n_repeat_words", _repeated_words(_EIGHTS))
            .drop(_WORDS, _FOURS, _EIGHTS))


def base_failed() -> Column:
    """True for documents that are too short or mostly repeat themselves."""
    return ((F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good and not toxic."""
    return (labels.filter("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL")
            .select("doc_id").distinct())


def ngram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, weight``: log of trusted over expected count, for every bucket.

    Counts cover all n-grams of all documents.  Only the ids of ``trusted`` are
    broadcast, so no text is shuffled.  Buckets with little evidence stay near 0.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.withColumn("_trusted", F.lit(1))), "doc_id", "left")
    grams = (_with_grams(_with_words(marked))
             .select("_trusted", F.explode(F.concat(_HASHES, _PAIRS)).alias("gram")))
    counts = grams.groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("raw"), F.count("_trusted").alias("good"))
    counts = materialize(counts, "ngram-counts")
    share = counts.select(F.sum("good") / F.sum("raw")).scalar()
    weight = F.log((F.col("good") + PRIOR_COUNT) / (F.col("raw") * share + PRIOR_COUNT))
    return (docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
            .join(counts, "bucket", "left")
            .select("bucket", F.coalesce(weight, F.lit(0.0)).alias("weight")))


def likelihood_score(weights: DataFrame) -> Column:
    """Length-normalised log-likelihood ratio of a document (0 without n-grams).

    The weights, one number a bucket, become a literal of the expression, so
    scoring needs no join.
    """
    values = [str(r["weight"]) for r in
              weights.orderBy("bucket").select(F.round("weight", 4).alias("weight")).collect()]
    table = F.from_json(F.lit(f"[{','.join(values)}]"), "array<double>")
    grams = F.concat(_HASHES, _PAIRS)
    total = F.aggregate(grams, F.lit(0.0), lambda acc, g: acc + F.get(
        table, F.pmod(g, F.lit(len(values))).cast("int")))
    return total / (F.size(grams) + NEUTRAL_GRAMS)


def low_quantile(scores: DataFrame, share: float) -> float | None:
    """The interpolated quantile ``share`` of ``score`` over all rows; None without rows.

    Only the lowest scores, up to the wanted rank, leave their tasks.
    """
    place = share * (scores.count() - 1)
    if place < 0:
        return None
    below = math.floor(place)
    lowest = [r["score"] for r in scores.orderBy("score").limit(below + 2).collect()]
    first, second = lowest[below], lowest[-1]
    return first if first == second else (below + 1 - place) * first + (place - below) * second


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds the base counts, ``base_failed``, ``score`` and ``kept`` to documents.

    ``labels`` (``doc_id, quality, toxic``) names trusted documents; without
    any, only the base rules decide.  Every row of ``docs`` is returned; columns
    of the same names are replaced.
    """
    trusted = materialize(trusted_documents(labels), "trusted")
    fitting = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    weights = materialize(ngram_weights(docs, trusted.filter(fitting)), "ngram-weights")
    score = likelihood_score(weights)
    scored = (_with_grams(_with_words(docs.select("doc_id", "text").join(
        F.broadcast(trusted.filter(~fitting)), "doc_id", "left_semi"))).select(score.alias("score")))
    least = low_quantile(materialize(scored, "trusted-scores"), TRUSTED_LOSS)
    judged = (measure(docs.drop("base_failed", "score", "kept")).withColumn("base_failed", base_failed()).withColumn("score", score))
    passes = F.lit(True) if least is None else F.col("score") >= F.lit(least)
    # A generated column, as the optimizer would rewrite a filter on a projected
    # one into copies of all the expressions above.
    return judged.select("*", F.explode(F.array(~F.col("base_failed") & passes)).alias("kept")
                         ).drop(*_INNER)
