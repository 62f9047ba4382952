"""Document fingerprints: Merkle trees over pieces, paragraphs and sections.

A paragraph is a line. Its leaves are pieces of at most ``piece`` characters cut
from its start, so a change spoils only the pieces it touches and those after it
in the same paragraph. A section ends after a paragraph whose digest starts with
0 or 8, so an inserted paragraph moves no other section's borders. Every node
is the SHA-256 of its children's digests: equal roots mean equal texts, and
differing branches lead to what was edited. All in Spark SQL expressions.
"""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.llm.store import table


def nodes(children: Column) -> Column:
    """Digests of the parents of ``children``: a parent ends after each child that carries a ``/``."""
    return F.transform(F.filter(F.split(F.array_join(children, ""), "/"), lambda x: x != ""), lambda x: F.sha2(x, 256))


def leaves(text: Column, piece: int = 32) -> Column:
    """Digests of a text's pieces in order; a ``/`` follows the last of each paragraph that a line end closes."""
    pieces = F.regexp_extract_all(text, F.lit(f"([^\\n]{{1,{piece}}}\\n?|\\n)"), F.lit(1))
    return F.transform(pieces, lambda x: F.concat(F.sha2(x, 256), F.when(F.endswith(x, F.lit("\n")), "/").otherwise("")))


def paragraphs(leaf_digests: Column) -> Column:
    return nodes(leaf_digests)


def root(leaf_digests: Column) -> Column:
    """The tree's root; an empty text's is the digest of no children."""
    closed = F.transform(paragraphs(leaf_digests), lambda x: F.concat(x, F.when(F.substring(x, 1, 1).isin("0", "8"), "/").otherwise("")))
    return F.sha2(F.array_join(nodes(closed), ""), 256)


def likeness(a: Column, b: Column) -> Column:
    """Twice the common leaves over all leaves of two trees, repeats counted once: 1 for equal texts, 0 for nothing in common."""
    total = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def changed_paragraphs(text: Column, other: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``text`` that have no equal in ``other``."""
    numbered = F.transform(paragraphs(leaves(text)), lambda x, k: F.struct(x.alias("digest"), k.alias("number")))
    return F.transform(F.filter(numbered, lambda x: ~F.array_contains(paragraphs(leaves(other)), x.digest)), lambda x: x.number)


def id_range(bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most doc_id: looked up in a list of lists, so in about 2 sqrt(n) steps."""
    width = isqrt(len(bounds)) + 1
    rows = [bounds[k : k + width] for k in range(0, len(bounds), width)]
    row = F.size(F.filter(F.lit([x[0] for x in rows]), lambda b: b <= F.col("doc_id"))) - 1
    return F.greatest(row * width + F.size(F.filter(F.get(F.lit(rows), row), lambda b: b <= F.col("doc_id"))), F.lit(0))


def with_next_text(docs: DataFrame, range_rows: int = 2000) -> DataFrame:
    """Adds ``next_text``: the text of the document with the next smaller doc_id; the last one's is the first's.

    Rows are dealt out by ranges of doc_id, at most 10,000 of them, so no task
    orders the whole table. Each range also gets a copy of the row that follows
    its last. A null doc_id comes last; rows with equal ids follow by text hash.
    """
    spark = docs.sparkSession
    count = docs.count()
    ranges = min(10_000, ceil(count / range_rows))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(ranges)], 20 * ranges)).first()[0] if count else None
    placed = docs.withColumn("range", id_range(sorted(set(cuts))) if cuts else F.lit(0))
    tops = sorted((r["range"], r["top"]) for r in placed.groupBy("range").agg(F.max("doc_id").alias("top")).collect())
    copies = [(top, tops[(k + 1) % len(tops)][0]) for k, (_, top) in enumerate(tops)]
    copied = F.broadcast(spark.createDataFrame(copies, "top long, copy int"))
    both = placed.join(copied, placed.doc_id.eqNullSafe(copied.top), "left").select(
        "doc_id",
        "text",
        F.explode(
            F.array_compact(F.array(F.struct(F.lit(False).alias("copied"), F.col("range").alias("at")), F.when(F.col("copy").isNotNull(), F.struct(F.lit(True).alias("copied"), F.col("copy").alias("at")))))
        ).alias("place"),
    )
    order = Window.partitionBy("place.at").orderBy("place.copied", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return both.withColumn("next_text", F.lead("text").over(order)).where(~F.col("place.copied")).drop("place")


def fingerprints_after_edit(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text of ``docs(doc_id, text)``, of an edited copy, and how alike they are.

    The edited copy has the last third of its characters replaced by the
    beginning of the next document. Null texts read as empty; an empty or very
    short text has nothing to replace and equals its copy. Repeated rows come
    back repeated; an empty table gives an empty result.
    """
    clean = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    trees = (
        with_next_text(clean)
        .select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), leaves(F.col("text")).alias("own"), leaves(F.col("next_text")).alias("next"))
        .withColumn("changed", leaves(F.col("edited")))
    )
    return trees.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        root(F.col("own")).alias("fingerprint"),
        root(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of its edited copy."""
    return fingerprints_after_edit(table(spark, sf_dir, "documents"))
