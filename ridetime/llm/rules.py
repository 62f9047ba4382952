"""Host-level quality rules: documents fail on their own text or with their whole source.

Each document's text statistics decide a base rule. Failures are counted by
source, each source's failure rate is shrunk towards the corpus rate with a
beta prior fitted to all sources, and the source's verdict joins back to its
documents. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.llm.store import stored, table
from ridetime.llm.words import WORD

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def neighbours(array: Column, combine) -> Column:
    """``combine(earlier, later)`` of each two neighbours in an array (empty for fewer than two)."""
    n = F.greatest(F.size(array) - 1, F.lit(0))
    return F.zip_with(F.slice(array, 1, n), F.slice(array, 2, n), combine)


def text_statistics(docs: DataFrame, window: int = 5) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to ``docs(text)``; a null text has none.

    ``n_repeat_words`` counts the words that lie in a run of ``window`` words found at least twice in the text.
    Runs are compared by 64-bit hash. Sorting a text's (hash, position) pairs brings equal runs together; the
    sorted starts of these then cover ``window`` words each, less what the next one overlaps.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(without(x, SPACES)) > 0)
    words = F.transform(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)), lambda w: F.xxhash64(w))
    counted = docs.withColumns(
        {
            "_words": words,
            "_lines": lines,
            "word_chars": F.length(without(text, SPACES)).cast("long"),
            "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"),
        }
    )
    several = F.greatest(F.size("_words") - window + 1, F.lit(0))
    run = F.arrays_zip(*(F.slice("_words", k + 1, several).alias(f"w{k}") for k in range(window)))
    hashed = counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_runs": F.transform(run, lambda x: F.xxhash64(x)),
        }
    ).drop("_words", "_lines")
    placed = F.sort_array(F.transform("_runs", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    again = F.flatten(neighbours(placed, lambda a, b: F.when(a.h == b.h, F.array(a.k, b.k)).otherwise(F.array().cast("array<int>"))))
    starts = F.when(F.size("_runs") > F.size(F.array_distinct("_runs")), F.sort_array(F.array_distinct(again))).otherwise(F.array().cast("array<int>"))
    covered = neighbours(F.col("_starts"), lambda a, b: F.least(b - a, F.lit(window)))
    return (
        hashed.withColumn("_starts", starts)
        .withColumn(
            "n_repeat_words",
            F.when(F.size("_starts") > 0, F.aggregate(covered, F.lit(window), lambda total, x: total + x)).otherwise(0).cast("long"),
        )
        .drop("_runs", "_starts")
    )


def host_verdicts(documents: DataFrame, most_failures: float = 0.5) -> DataFrame:
    """``(source, n_docs, n_failed, failure_rate, host_kept)`` from rows ``(source, base_failed)``.

    The prior is Beta(m s, (1 - m) s): ``m`` is the mean failure rate and ``s``
    follows from how far the sources' rates spread beyond chance (method of
    moments, between 1 and 1000). Small sources stay near ``m``; a source is
    rejected if its shrunk rate is over ``most_failures``. Documents without a
    source form one of their own.
    """
    hosts = stored(documents.groupBy("source").agg(F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed")), "hosts")
    total = hosts.agg(F.sum("n_failed").alias("failed"), F.sum("n_docs").alias("docs"), F.count("*").alias("hosts")).first()
    docs = total.docs or 1
    mean = (total.failed or 0) / docs
    squares = hosts.agg(F.sum(F.col("n_docs") * (F.col("n_failed") / F.col("n_docs") - mean) ** 2)).first()[0] or 0.0
    noise = mean * (1 - mean)
    beyond = squares / docs - noise * total.hosts / docs
    strength = min(1000.0, max(1.0, noise / beyond - 1)) if beyond > 0 else 1000.0
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.select("source", "n_docs", "n_failed", rate.alias("failure_rate"), (rate <= most_failures).alias("host_kept"))


def quality_rules(docs: DataFrame, least_words: int = 10, most_repeated: int = 20, most_failures: float = 0.5) -> DataFrame:
    """Text statistics and verdicts for each row of ``docs(doc_id, text, source)``.

    A document fails the base rule with fewer than ``least_words`` words or with
    over ``most_repeated`` percent of them in repeated runs, and is kept if
    neither it nor its source fails. A null or empty text fails; repeated rows
    are judged alike and count each; an empty table gives an empty result.
    """
    few, repeated = F.col("n_words") < least_words, F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated
    judged = text_statistics(docs.select("doc_id", "source", "text")).drop("text").withColumn("base_failed", few | repeated)
    judged = stored(judged, "text-statistics")
    hosts = host_verdicts(judged, most_failures).withColumnRenamed("source", "host")
    joined = judged.join(hosts, F.col("source").eqNullSafe(F.col("host")))
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("host_kept")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "failure_rate"
    )


def host_quality_rules(spark, sf_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it and its source pass."""
    return quality_rules(table(spark, sf_dir, "documents"))
