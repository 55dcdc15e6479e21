"""Group-aware splits and cross-validation folds, computed without a global sort.

Every unit (an incident) gets a pseudo-random number from a seeded hash of its key, so the
assignment depends only on the units and the seed, never on row order, repeats or
partitioning. Shares are ranges of that number. Round-robin folds need each unit's position in a global
order; that order is split into many cells (for instance hash buckets, or group size and
hash bucket), the cells are counted (a small table), cumulative offsets are computed over
the counts, and each unit's position is its cell offset plus its rank inside the cell. Each
sorted window thus holds one cell only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HASH_SPACE = float(2 ** 53)


def unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) from a seeded 64-bit hash of the key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(2 ** 53)).cast("double") / F.lit(HASH_SPACE)


def ordered_positions(df: DataFrame, cells: list[tuple[Column, bool]], within: list[Column],
                      partition_by: list[str] | None = None) -> DataFrame:
    """Add ``_pos`` (0-based position in the order of the cells, then ``within``) and ``_n``
    (the total), both counted separately inside each ``partition_by`` group when given.

    ``cells`` are (expression, ascending) pairs whose distinct values are few; the per-cell
    count table is small and is broadcast back onto the units.
    """
    part = partition_by or []
    named = df.withColumns({f"_c{i}": c for i, (c, _) in enumerate(cells)})
    cell_cols = [f"_c{i}" for i in range(len(cells))]
    counts = named.groupBy(*part, *cell_cols).agg(F.count("*").alias("_cnt"))
    sorted_cells = [F.col(f"_c{i}").asc() if asc else F.col(f"_c{i}").desc() for i, (_, asc) in enumerate(cells)]
    running = Window.partitionBy(*part).orderBy(*sorted_cells).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(*part)
    offsets = counts.select(*part, *cell_cols,
                            F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_off"),
                            F.sum("_cnt").over(total).alias("_n"))
    inside = Window.partitionBy(*part, *cell_cols).orderBy(*within)
    return (named.join(F.broadcast(offsets), part + cell_cols)
            .withColumn("_pos", F.col("_off") + F.row_number().over(inside) - 1)
            .drop("_off", *cell_cols))


def share_split(units: DataFrame, key: str, shares: list[tuple[str, float]], seed: int = 1) -> DataFrame:
    """Label each unit by where its hash falls, so that no other unit can change its label.

    ``shares`` lists (label, share of what earlier labels leave), e.g. [('holdout', 0.15),
    ('eval', 0.17), ('train', 1.0)]. So that tiny sets fill both ends, the unit with the least hash
    always gets the first label and the one with the greatest the last; with more than a few
    dozen units their hashes fall there anyway.
    """
    u = unit_hash(F.col(key), seed)
    least, most = units.agg(F.min(u), F.max(u)).first()
    label, left, bound = None, 1.0, 0.0
    for name, share in shares[:-1]:
        bound += left * share
        left *= 1 - share
        inside = u < bound
        if label is None:
            label = F.when(u == F.lit(most), F.lit(shares[-1][0])).when(inside | (u == F.lit(least)), F.lit(name))
        else:
            label = label.when(inside, F.lit(name))
    return units.withColumn("split", label.otherwise(F.lit(shares[-1][0])))


def round_robin_folds(units: DataFrame, key: str, k: int, seed: int = 1, size_col: str | None = None,
                      strata: str | None = None, cells: int = 1024) -> DataFrame:
    """Assign folds 0..k-1 round-robin over units ordered by size (largest first) and hash.

    Within each stratum the fold counts differ by at most one; with ``size_col`` the fold
    totals of size differ by at most the largest unit's size (descending round-robin).
    """
    df = units.withColumn("_u", unit_hash(F.col(key), seed))
    order = []
    if size_col:
        order.append((F.col(size_col), False))
    order.append((F.floor(F.col("_u") * cells).cast("int"), True))
    pos = ordered_positions(df, order, [F.col("_u"), F.col(key)], [strata] if strata else None)
    return pos.withColumn("fold", F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_u", "_pos", "_n")
