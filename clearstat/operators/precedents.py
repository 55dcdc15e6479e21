"""The closed cases most like each open one, without comparing case with case.

Cases with the same set of traits form a profile. Profiles come from bounded code tables, so they are far
fewer than cases, and only those that share a trait are compared. That tells which profiles can hold an
open case's closest precedents. Within a profile the cases nearest in time are looked up for every day
that is asked for, in an order that keeps only a few cases of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import cut_lineage


def _closest(wanted: DataFrame, offered: DataFrame, k: int, least: float) -> DataFrame:
    """(wanted, offered, similarity, total): the closest profiles of at least that similarity which together hold ``k``
    closed cases, whole ties included, and how many closed cases all of that similarity hold.

    The rarest traits of ``wanted`` come first. A profile that is similar enough has so many of them that it must have
    one of the first few, so no others are looked up.
    """
    few = F.size("traits") - F.ceil(F.size("traits") * least).cast("int") + 1
    parts = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = wanted.select("wanted", "traits", F.explode(F.slice("traits", 1, few)).alias("trait")).repartition(parts, "trait")
    others = offered.select(F.col("profile").alias("offered"), "n", F.col("traits").alias("other"), F.explode("traits").alias("trait")).repartition(parts, "trait")
    # Profiles with several traits in common meet at each of them; only the first counts.
    common = asked.join(others, "trait").withColumn("common", F.array_intersect("traits", "other")).filter(F.col("common")[0] == F.col("trait"))
    shared = F.size("common")
    scored = common.select("wanted", "offered", "n", (shared / (F.size("traits") + F.size("other") - shared)).alias("similarity"))
    levels = scored.filter(F.col("similarity") >= least).groupBy("wanted", "similarity").agg(F.sum("n").alias("n"), F.collect_list("offered").alias("offered"))
    mine = Window.partitionBy("wanted")
    levels = levels.withColumns({"closer": F.sum("n").over(mine.orderBy(F.desc("similarity"))) - F.col("n"), "total": F.sum("n").over(mine)})
    return cut_lineage(wanted.sparkSession, levels.filter(F.col("closer") < k).select("wanted", F.explode("offered").alias("offered"), "similarity", "total"))


def _profile_pairs(wanted: DataFrame, offered: DataFrame, k: int) -> DataFrame:
    """(wanted, offered, similarity): the closest profiles that together hold ``k`` closed cases, whole ties included.

    Both inputs have ``profile`` and ``traits``, the second also its number ``n`` of closed cases. ``offered`` is null,
    for all closed cases, if fewer than ``k`` share a trait. Only profiles with fewer than ``k`` closed cases of their
    own are compared with others: first with those that have half of all traits in common, then, if these are too few, with all.
    """
    columns = ("wanted", "offered", "similarity")
    own = (offered.filter((F.col("n") >= k) & (F.size("traits") > 0)).join(wanted.select("profile"), "profile")
           .select(F.col("profile").alias("wanted"), F.col("profile").alias("offered"), F.lit(1.0).alias("similarity")))
    rare = wanted.select(F.col("profile").alias("wanted"), "traits").join(own.select("wanted"), "wanted", "left_anti")
    spread = offered.select(F.explode("traits").alias("trait")).groupBy("trait").agg(F.count("*").alias("spread"))
    ordered = (rare.select("wanted", F.explode("traits").alias("trait")).join(spread, "trait").groupBy("wanted")
               .agg(F.array_sort(F.collect_list(F.struct("spread", "trait"))).alias("known")))
    unseen = F.array_except("traits", "known.trait")
    ordered = cut_lineage(wanted.sparkSession, rare.join(ordered, "wanted").select("wanted", F.concat(unseen, "known.trait").alias("traits")))
    close = _closest(ordered, offered, k, 0.5)
    enough = close.filter(F.col("total") >= k)
    far = _closest(ordered.join(enough, "wanted", "left_anti"), offered, k, 0.0)
    found = enough.unionAll(far)
    rest = (rare.join(found.filter(F.col("total") >= k), "wanted", "left_anti")
            .select("wanted", F.lit(None).cast("long").alias("offered"), F.lit(0.0).alias("similarity")))
    return own.unionAll(found.select(*columns)).unionAll(rest)


def _nearest(closed: DataFrame, lookups: DataFrame, reach: int) -> DataFrame:
    """Add to ``lookups`` (offered, day) the ``found`` closed cases of that profile: the ``reach`` nearest ones before and after, and undated ones."""
    pool = closed.select(F.col("profile").alias("offered"), "day", "incident_id")
    pool = pool.unionAll(pool.withColumn("offered", F.lit(None).cast("long")))
    place = F.row_number().over(Window.partitionBy("offered", "day").orderBy("incident_id"))
    pool = pool.withColumn("_place", place).filter(F.col("_place") <= reach).drop("_place")

    case, few = F.struct("day", "incident_id"), -(reach - 1)
    profile = Window.partitionBy("offered")
    dated = pool.filter("day is not null").select(
        "offered", "day", "incident_id", F.lit(0).alias("asked"),
        F.collect_list(case).over(profile.orderBy("day", F.desc("incident_id")).rowsBetween(few, 0)).alias("before"),
        F.collect_list(case).over(profile.orderBy(F.desc("day"), F.desc("incident_id")).rowsBetween(few, 0)).alias("after"))
    events = dated.unionByName(lookups.withColumn("asked", F.lit(1)), allowMissingColumns=True)
    forward = profile.orderBy("day", "asked", F.desc("incident_id")).rowsBetween(Window.unboundedPreceding, 0)
    backward = profile.orderBy(F.desc("day"), F.desc("asked"), F.desc("incident_id")).rowsBetween(Window.unboundedPreceding, 0)
    around = events.select("offered", "day", "asked", F.last("before", ignorenulls=True).over(forward).alias("before"),
                           F.last("after", ignorenulls=True).over(backward).alias("after")).filter("asked = 1")

    def least(cases):
        return F.slice(F.array_sort(F.collect_list(cases)), 1, reach)

    others = pool.groupBy(F.col("offered").alias("_offered")).agg(
        least(F.struct("incident_id", "day")).alias("first"), least(F.when(F.col("day").isNull(), F.struct("incident_id", "day"))).alias("undated"))
    none = F.array().cast("array<struct<day:bigint,incident_id:bigint>>")

    def cases(name):
        return F.transform(name, lambda c: F.struct(c["day"].alias("day"), c["incident_id"].alias("incident_id")))

    dated_found = F.concat(F.coalesce("before", none), F.coalesce("after", none), cases("undated"))
    return (around.join(others, F.col("offered").eqNullSafe(F.col("_offered")))
            .select("offered", "day", F.when(F.col("day").isNull(), cases("first")).otherwise(dated_found).alias("found")))


def similar_cases(opened: DataFrame, closed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` closed cases most like each open one: ``incident_id``, ``rank``, ``similar_incident_id``, ``similarity``.

    Both inputs have ``incident_id``, ``traits`` (a sorted array without repeats, maybe empty) and ``day`` (a number or
    null). Similarity is the share of common traits among all of both; ties go to the case nearer in time, unknown
    times last, then to the smaller id.
    """
    # Numbers stand for the profiles from here on, as many more rows name a profile than there are profiles.
    counts = (opened.select("traits", F.lit(1).alias("open")).unionAll(closed.select("traits", F.lit(0).alias("open")))
              .groupBy("traits").agg(F.sum("open").alias("asking"), F.count_if(F.col("open") == 0).alias("n")))
    profiles = cut_lineage(opened.sparkSession, counts.withColumn("profile", F.monotonically_increasing_id()))
    opened, closed = (cases.join(profiles.select("traits", "profile"), "traits").select("incident_id", "profile", "day") for cases in (opened, closed))
    pairs = _profile_pairs(profiles.filter("asking > 0"), profiles.filter("n > 0"), k)
    asked = opened.select(F.col("profile").alias("wanted"), "day").distinct().join(pairs, "wanted")
    # Fewer than k cases can appear both by their own profile and among all cases.
    found = _nearest(closed, asked.select("offered", "day").distinct(), 2 * k - 1).withColumnsRenamed({"offered": "_offered", "day": "_day"})
    candidates = (asked.join(found, F.col("offered").eqNullSafe(F.col("_offered")) & F.col("day").eqNullSafe(F.col("_day")))
                  .select("wanted", "day", "similarity", F.explode("found").alias("case"))
                  .groupBy("wanted", "day", F.col("case.incident_id").alias("similar_incident_id"))
                  .agg(F.max("similarity").alias("similarity"), F.min(F.abs(F.col("case.day") - F.col("day"))).alias("apart")))
    order = Window.partitionBy("wanted", "day").orderBy(F.desc("similarity"), F.asc_nulls_last("apart"), "similar_incident_id")
    best = candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).withColumnRenamed("day", "_day")
    return (opened.join(best, (F.col("profile") == F.col("wanted")) & F.col("day").eqNullSafe(F.col("_day")))
            .select("incident_id", "rank", "similar_incident_id", "similarity"))
