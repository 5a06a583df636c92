"""Stratified sampling with a per-stratum size close to its target.

Each row gets a uniform value from a seeded hash of its key, so the same seed
always picks the same rows and every row of a stratum has the same chance.
Instead of keeping rows whose value falls under ``fraction`` (which lets the
count drift binomially), the cut-off is each stratum's approximate
``fraction`` quantile of those values: ``percentile_approx`` is a mergeable
sketch, so no stratum is ever sorted or gathered in one task, and the kept
count is within ``n / accuracy`` of ``fraction * n``.  Rows meet their cut-off by
stratum and part of it, so a stratum holding most rows is spread as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1

#: Parts of a stratum that can go to different tasks.
PARTS = 256


def uniform_hash(key: Column, seed: int) -> Column:
    """A value in [0, 1) from a seeded 64-bit hash of ``key``."""
    return (F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(_MANTISSA))).cast("double") / float(1 << 53)


def stratified_sample(
    df: DataFrame, stratum: str, key: str, fraction: float, seed: int = 17, accuracy: int = 100000
) -> DataFrame:
    """Rows of ``df`` sampled to about ``fraction`` of each ``stratum``, chosen by ``key``."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    scored = df.withColumns({"_u": uniform_hash(F.col(key), seed), "_part": F.pmod(F.hash(key), F.lit(PARTS))})
    cuts = scored.groupBy(F.col(stratum).alias("_stratum")).agg(F.percentile_approx("_u", fraction, accuracy).alias("_cut"))
    every_part = cuts.withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    same = F.col(stratum).eqNullSafe(F.col("_stratum")) & (F.col("_part") == F.col("_of"))
    kept = scored.join(every_part, same).where(F.col("_u") <= F.col("_cut"))
    return kept.select(*df.columns)
