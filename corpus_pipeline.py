"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, where
``docs`` is what the step before returned, and all but the last return the
columns of ``documents``. ``run`` applies them to the ``documents`` table.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.mixing import mix, rising_weights
from ridetime.llm.packing import packed
from ridetime.llm.quality import quality_score, train
from ridetime.llm.simhash import near_duplicates
from ridetime.llm.store import release_shuffles, stored, table
from ridetime.llm.suffixes import without_repeats


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``_row``, from 0 in order of doc_id, null last.

    Steps tell rows apart by it, as ids may be missing or repeated. Rows with
    equal ids follow by a hash of their content, so reruns number them alike.
    """
    order = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64(*docs.columns))
    placed = stored(order.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    release_shuffles(docs.sparkSession)
    # The upper bits of the id are the number of the sorted part, the lower 33 the place in it.
    part = F.shiftright("_row", 33).cast("int")
    counts = {r.part: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    before = [0, *accumulate(counts.get(k, 0) for k in range(max(counts, default=0)))]
    return placed.withColumn("_row", F.get(F.lit(before), part) + F.col("_row").bitwiseAND(F.lit(2**33 - 1)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is under 0.3. The classifier learns from the labels of the documents given."""
    model = train(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model) >= 0.3)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest doc_id."""
    rows = numbered(docs)
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    others = found.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what earlier documents already say in runs of 50 bytes or more.

    Characters that a cut splits go too, and so do documents of which nothing is left.
    """
    rows = numbered(docs).withColumnsRenamed({"doc_id": "_id", "_row": "doc_id"})
    cut = without_repeats(rows, whole_characters=True).where("n_removed = 0 or n_removed < n_bytes")
    text = F.col("kept").cast("string")
    new = {"doc_id": F.col("other")["_id"], "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(new.get(c, F.col("other")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to weights 1, 2, 3, repeating: a document comes back as often as the mix takes it, 0 to 3 times."""
    rows = numbered(docs)
    taken = mix(rows.select(F.col("_row").alias("doc_id"), "source", "text"), rising_weights).where("times > 0")
    drawn = rows.join(taken.select(F.col("doc_id").alias("_row"), F.col("times").alias("_times")), "_row")
    return drawn.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))).alias("_copy")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document in sequences of at most 1024 tokens."""
    return packed(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("simhash near-dedup", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_text),
    ("source mixing", mix_sources),
    ("pattern packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
