"""Forward as-of join: each left row takes the earliest right row at or after it.

Spark has no public as-of join, so it is composed from a union and one
window. Both sides are tagged and unioned, partitioned by the equality keys
*and a time bucket*, ordered by time descending with right rows first on
ties; a running ``min`` over that order (an incremental frame, linear per
partition) gives every left row the earliest right row at or after its time.

Buckets are at least as wide as the largest tolerance, and each right row
is copied into the bucket of ``time - tolerance`` as well as its own, so a
match within the tolerance is always found in the left row's bucket. The
bucket bounds each window partition to one key's rows of one day, so a hot
key (a busy vehicle or route) never lands whole in a single task. There is
exactly one shuffle: the window's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.functions.timeparse import epoch_seconds

DAY_S = 86_400


def asof_forward(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: list[str] | list[tuple[str, str]],
    tolerance_s: int,
    suffix: str = "_right",
    right_cols: list[str] | None = None,
) -> DataFrame:
    """Left rows with the columns of the earliest right row in ``[t, t + tolerance_s]``.

    ``by`` holds equality keys, as names present on both sides or
    (left name, right name) pairs. Unmatched left rows are kept with nulls.
    Right columns whose names clash with left ones get ``suffix``. Null keys
    or times never match; tied right rows are ordered by their values.
    """
    pairs = [(b, b) if isinstance(b, str) else tuple(b) for b in by]
    bucket_s = max(DAY_S, int(tolerance_s))
    rkeys = {r for _, r in pairs}
    payload = right_cols if right_cols is not None else [c for c in right.columns if c not in rkeys]
    out_names = {c: (c + suffix if c in left.columns else c) for c in payload}

    lstruct = F.struct(*[F.col(f"`{c}`") for c in left.columns])
    rstruct = F.struct(*[F.col(f"`{c}`").alias(out_names[c]) for c in payload])
    l_type = left.select(lstruct.alias("x")).schema["x"].dataType
    r_type = right.select(rstruct.alias("x")).schema["x"].dataType

    lt = epoch_seconds(left_on)
    L = left.select(
        *[F.col(f"`{lk}`").alias(f"_k{i}") for i, (lk, _) in enumerate(pairs)],
        lt.alias("_t"),
        F.floor(lt / bucket_s).alias("_b"),
        F.lit(1).alias("_side"),
        lstruct.alias("_l"),
        F.lit(None).cast(r_type).alias("_r"),
    )
    rt = epoch_seconds(right_on)
    not_null = F.col(f"`{right_on}`").isNotNull()
    for _, rk in pairs:
        not_null = not_null & F.col(f"`{rk}`").isNotNull()
    R = right.filter(not_null).select(
        *[F.col(f"`{rk}`").alias(f"_k{i}") for i, (_, rk) in enumerate(pairs)],
        rt.alias("_t"),
        F.explode(F.array_distinct(F.array(F.floor(rt / bucket_s), F.floor((rt - F.lit(int(tolerance_s))) / bucket_s)))).alias("_b"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(l_type).alias("_l"),
        rstruct.alias("_r"),
    )
    keys = [f"_k{i}" for i in range(len(pairs))]
    w = (
        Window.partitionBy(*keys, "_b")
        .orderBy(F.col("_t").desc(), F.col("_side").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = F.min(F.when(F.col("_side") == 0, F.struct(F.col("_t").alias("t"), F.col("_r").alias("r")))).over(w)
    matched = (
        L.unionByName(R)
        .withColumn("_m", nearest)
        .filter(F.col("_side") == 1)
        .withColumn("_hit", (F.col("_m.t") - F.col("_t")) <= F.lit(int(tolerance_s)))
    )
    return matched.select(
        "_l.*", *[F.when(F.col("_hit"), F.col(f"_m.r.`{out_names[c]}`")).alias(out_names[c]) for c in payload]
    )

