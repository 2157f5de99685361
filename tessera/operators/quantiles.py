"""Exact order statistics (medians, quartiles) without gathering a column in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer, which for a whole-table median means one task holding the whole
column.  Here the k-th smallest value is selected by its rank:

1. the values are dealt out in ranges, sorted within each, and stored once
   with their positions; equal values are spread by a second sort column, so a
   very common one does not fill a range alone;
2. one aggregate gives each range's number of values, and the running total
   says in which range, and at which position there, each wanted rank lies;
3. the values at just these positions are read.

Only the counts per range and the selected values reach the driver, whatever
the column's size and distribution.  Approximate quantiles for very large
inputs stay available through ``percentile_approx``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialized


def _ranks_for_median(n: int) -> list[int]:
    return sorted({(n + 1) // 2, n // 2 + 1})


def median_ranks(n: int) -> list[int]:
    """1-based ranks whose mean is the median of ``n`` values."""
    return _ranks_for_median(n) if n else []


def interpolation_ranks(p: float) -> Callable[[int], list[int]]:
    """Ranks needed for quantile ``p`` with linear interpolation at ``p * (n - 1)``."""
    def ranks(n: int) -> list[int]:
        if n == 0:
            return []
        pos = p * (n - 1)
        lo = math.floor(pos)
        return sorted({lo + 1, min(lo + 2, n)})
    return ranks


def order_statistics(values: DataFrame, value: str, group: str | None,
                     ranks: Callable[[int], list[int]]) -> tuple[dict, dict]:
    """The values at the requested 1-based ranks, per group.

    ``ranks`` maps a group's non-null count to the ranks wanted.  Returns
    ``(counts, stats)`` with ``counts[g] = n`` and ``stats[g][rank] = value``.
    NULL and NaN values are ignored.
    """
    g = F.col(group).cast("string") if group else F.lit("")
    # Dealing out in ranges samples its input first: stored, the plan behind it runs once.
    vals = materialized(values.select(g.alias("g"), F.col(value).cast("double").alias("v"))
                        .filter(F.col("v").isNotNull() & ~F.isnan("v")))
    ordered = materialized(vals.withColumn("tie", F.monotonically_increasing_id())
                           .repartitionByRange("g", "v", "tie").sortWithinPartitions("g", "v")
                           .select("g", "v", F.monotonically_increasing_id().alias("at")))
    # Positions count on within a range and start anew, and higher, in the next.
    ranges = ordered.groupBy("g", F.shiftright("at", 33).alias("part")).agg(
        F.count("v").alias("n"), F.min("at").alias("first")).orderBy("first").collect()
    counts: dict = {}
    for r in ranges:
        counts[r.g] = counts.get(r.g, 0) + r.n
    wanted = {name: ranks(n) for name, n in counts.items()}
    places, seen = {}, dict.fromkeys(counts, 0)
    for r in ranges:
        places.update({r.first + k - seen[r.g] - 1: (r.g, k) for k in wanted[r.g] if seen[r.g] < k <= seen[r.g] + r.n})
        seen[r.g] += r.n
    stats: dict = {name: {} for name in counts}
    for r in ordered.filter(F.col("at").isin(*places)).collect() if places else []:
        name, rank = places[r["at"]]
        stats[name][rank] = r.v
    return counts, stats


def exact_median(values: DataFrame, value: str) -> float | None:
    """Exact median of a column over the whole table (NULL when it has no values)."""
    counts, stats = order_statistics(values, value, None, median_ranks)
    if not counts or counts.get("", 0) == 0:
        return None
    picked = [stats[""][k] for k in median_ranks(counts[""])]
    return sum(picked) / len(picked)


def interpolated_quantile(n: int, at_rank: dict, p: float) -> float | None:
    """Linear-interpolation quantile from the rank values ``interpolation_ranks`` asked for."""
    if n == 0:
        return None
    pos = p * (n - 1)
    lo = math.floor(pos)
    frac = pos - lo
    a = at_rank[lo + 1]
    b = at_rank[min(lo + 2, n)]
    return a + frac * (b - a)
