"""Key reconciliation: which source keys the target lacks, and the counts
around them.

The diff is a ``left_anti`` join over the key columns alone, so the scan of
the (usually much larger) target reads only its key columns.  Catalyst and
adaptive execution choose between a broadcast hash join, when the target keys
measure small at run time, and a sort-merge join otherwise; skewed key
partitions are split by the adaptive skew-join rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carryover.functions.numbers import DIGITS
from carryover.operators.ranges import DateLike, range_condition
from carryover.sources.targets import KeyedTarget


def _aligned_key_condition(src: DataFrame, tgt: DataFrame, src_keys: Sequence[str],
                           tgt_keys: Sequence[str], null_safe: bool,
                           prefix: str) -> tuple[DataFrame, Column]:
    renamed = tgt.select(*[F.col(t).alias(f"{prefix}{i}") for i, t in enumerate(tgt_keys)])
    cond = None
    for i, s in enumerate(src_keys):
        left, right = src[s], renamed[f"{prefix}{i}"]
        if src.schema[s].dataType != tgt.schema[tgt_keys[i]].dataType:
            # 1 equals '1': compare differing types as text.
            left, right = left.cast(StringType()), right.cast(StringType())
        part = left.eqNullSafe(right) if null_safe else left == right
        cond = part if cond is None else cond & part
    return renamed, cond


def missing_keys(src: DataFrame, tgt: DataFrame, src_keys: Sequence[str],
                 tgt_keys: Sequence[str] | None = None, null_safe: bool = False) -> DataFrame:
    """Source rows whose key is absent from the whole target.

    Repeated source keys are all kept.  By default a NULL key part never
    matches, so such rows always count as missing; loads pass
    ``null_safe=True`` so that a rerun adds nothing.
    """
    tgt_keys = list(tgt_keys or src_keys)
    renamed, cond = _aligned_key_condition(src, tgt, src_keys, tgt_keys, null_safe, "__tk")
    return src.join(renamed, cond, "left_anti")


def count_missing(keys_df: DataFrame, tgt: DataFrame, src_keys: Sequence[str],
                  tgt_keys: Sequence[str], rows: str, where: Column) -> tuple[int, int]:
    """The sum of ``rows`` over all keys of ``keys_df``, and how many of the keys that
    meet ``where`` the target lacks, NULL parts being equal.  Both come from one pass."""
    held, cond = _aligned_key_condition(keys_df, tgt.select(*tgt_keys).distinct(), src_keys, tgt_keys, True, "__tk")
    marked = keys_df.join(held.withColumn("__held", F.lit(True)), cond, "left")
    found = marked.agg(F.coalesce(F.sum(rows), F.lit(0)).alias("rows"),
                       F.count_if(where & F.col("__held").isNull()).alias("missing")).first()
    return found["rows"], found["missing"]


def missing_from_keyed(src: DataFrame, target: KeyedTarget) -> DataFrame:
    """Source rows whose key the target lacks, without moving the target.

    Only the source's rows are shuffled, straight to the target's buckets, so
    the cost of a load follows the rows it brings and not the rows loaded
    before.  Select the key columns alone where the rows are wide.  The target
    holds no NULL keys, so source rows with one always count as missing.
    """
    keys = list(target.key)
    same_types = src.withColumns({k: F.col(k).cast(target.schema[k].dataType) for k in keys})
    return same_types.join(target.read().select(*keys), keys, "left_anti")


def probably_among(df: DataFrame, keys_df: DataFrame, keys: Sequence[str], bits: int) -> DataFrame:
    """The rows of ``df`` whose key may be in ``keys_df``: all that are, and few
    others.  A Bloom filter of ``bits`` bits goes to every task, so the rows
    left out never reach a shuffle."""
    place = F.pmod(F.xxhash64(*keys), F.lit(bits))
    marks = keys_df.select(place.alias("__place")).groupBy(F.bitmap_bucket_number("__place").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__place")).alias("__bitmap"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__bitmap", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    # bits / 8 bytes in all
    return (df.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("__bucket"))
            .filter(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1).drop("__bucket", "__bitmap"))


def fetch_missing_rows(src: DataFrame, keys_df: DataFrame, keys: Sequence[str],
                       max_filter_bits: int = 2 ** 28) -> DataFrame:
    """Full source rows for a set of missing keys, NULL parts being equal.

    Most source rows are usually loaded already.  A Bloom filter of the keys
    drops them at the scan, and only the rest, with a few percent of false
    hits, are shuffled to the exact comparison.  With so many missing keys that
    the filter would exceed ``max_filter_bits``, all rows are compared.
    """
    bits = 1 << max(15, (16 * keys_df.count()).bit_length())
    likely = probably_among(src, keys_df, keys, bits) if bits <= max_filter_bits else src
    renamed, cond = _aligned_key_condition(likely, keys_df, keys, keys, True, "__tk")
    return likely.join(renamed, cond, "left_semi")


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in a total order; NULL key parts are equal.

    ``row_number() = 1`` is planned with a partial window-group limit before
    the shuffle, so a key repeated on many rows sends at most one row per map
    task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def range_count(tgt: DataFrame, column: str | None, lo: DateLike, hi: DateLike) -> DataFrame:
    """One row, ``rows``: target rows in the whole-day range; NULL when a bound
    or the date column is absent."""
    cond = range_condition(tgt, column, lo, hi) if column else None
    if cond is None:
        return tgt.limit(0).groupBy().agg(F.lit(None).cast("bigint").alias("rows"))
    return tgt.filter(cond).groupBy().agg(F.count(F.lit(1)).alias("rows"))


def numeric_max(column: str, data_type=None) -> Column:
    """Aggregate: the numeric maximum of a key column, 0 when there is none.

    Text keys count only when all digits and compare as numbers, not text.
    """
    c = F.col(column)
    if data_type is not None and not isinstance(data_type, StringType):
        value = c.cast("decimal(38,0)")
    else:
        value = F.when(c.rlike(DIGITS), c.try_cast("decimal(38,0)"))
    return F.coalesce(F.max(value), F.lit(0).cast("decimal(38,0)"))


def key_high_water(tgt: DataFrame, column: str) -> DataFrame:
    """One row, ``base``: the numeric maximum of a target key column."""
    agg = numeric_max(column, tgt.schema[column].dataType)
    return tgt.groupBy().agg(agg.cast("decimal(20,0)").alias("base"))


def sample_keys(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` distinct keys in key order (a top-n report, not a
    random sample), each as readable text ``k=v, k=v`` with NULL spelled out,
    numbered 1..n as ``rank``."""
    from pyspark.sql import Window

    parts = [F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("NULL")))
             for k in keys]
    order = [F.col(k).asc_nulls_first() for k in keys]
    first = df.select(*keys).distinct().orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        F.concat_ws(", ", *parts).alias("label"))
