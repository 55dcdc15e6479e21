"""Settling and decoding of the per-batch code tables.

Each delivered batch (state, year) carries its own copy of every code table, and ids can
change meaning between years. Two views are offered:

* ``yearly_lookup``: the copy to decode a row of a given data year with: for each
  (lookup, batch year), the rows of the last state in load order that delivered that lookup.
* ``settled_lookups``: what a truncate-and-reload loader leaves after all batches: for each
  lookup, the whole last batch holding it, with three lookups taken from canonical copies.

Code tables are bounded by construction (a ``smallint`` id per lookup and batch), so the
decoded side of every join is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .text import strip_ws

# Load order of the state batches within a year.
STATE_ORDER = ("NH", "ME", "MA", "RI", "VT", "CT")
# Lookups loaded once from the canonical copies (batch_state 'ALL') instead of the batches.
CANONICAL_LOOKUPS = ("relationship", "prop_desc_type", "offense_type")
CANONICAL_STATE = "ALL"


def state_rank(c: Column) -> Column:
    """1-based position of a batch state in load order; 0 for states outside it."""
    return F.array_position(F.array(*[F.lit(s) for s in STATE_ORDER]), c)


def clean_name(c: Column) -> Column:
    return strip_ws(c)


def yearly_lookup(code_lookups: DataFrame, lookup_name: str) -> DataFrame:
    """(batch_year, code_id, code, name) decoding rows of one lookup per data year."""
    rows = (code_lookups
            .filter((F.col("lookup_name") == lookup_name) & F.col("batch_year").isNotNull())
            .withColumn("_rank", state_rank(F.col("batch_state")))
            .filter(F.col("_rank") > 0))
    last = Window.partitionBy("batch_year")
    return (rows
            .withColumn("_last", F.max("_rank").over(last))
            .filter(F.col("_rank") == F.col("_last"))
            .select("batch_year", "code_id", "code", clean_name(F.col("name")).alias("name"))
            .distinct())


def canonical_lookup(code_lookups: DataFrame, lookup_name: str) -> DataFrame:
    """(code_id, code, name) of the canonical copy of one lookup."""
    return (code_lookups
            .filter((F.col("lookup_name") == lookup_name) & (F.col("batch_state") == CANONICAL_STATE))
            .select("code_id", "code", clean_name(F.col("name")).alias("name"))
            .distinct())


def decode(df: DataFrame, code_lookups: DataFrame, lookup_name: str, id_col: str,
           year_col: str = "data_year", code_as: str | None = None,
           name_as: str | None = None, how: str = "left") -> DataFrame:
    """Join the yearly copy of a lookup on (year_col, id_col), adding code and/or name.

    ``how='inner'`` drops rows whose id is null or absent from that year's copy.
    """
    lk = yearly_lookup(code_lookups, lookup_name)
    cols = [F.col("batch_year").alias("_lk_year"), F.col("code_id").alias("_lk_id")]
    if code_as:
        cols.append(F.col("code").alias(code_as))
    if name_as:
        cols.append(F.col("name").alias(name_as))
    lk = F.broadcast(lk.select(*cols))
    cond = (F.col(year_col) == F.col("_lk_year")) & (F.col(id_col) == F.col("_lk_id"))
    return df.join(lk, cond, how).drop("_lk_year", "_lk_id")


def decode_one(df: DataFrame, code_lookups: DataFrame, lookup_name: str, id_col: str, name_as: str,
               year_col: str = "data_year") -> DataFrame:
    """Add the name of ``id_col``, the smallest if its year's copy has several, so that no row multiplies."""
    names = (yearly_lookup(code_lookups, lookup_name).groupBy("batch_year", "code_id").agg(F.min("name").alias(name_as))
             .withColumnsRenamed({"batch_year": "_lk_year", "code_id": "_lk_id"}))
    cond = (F.col(year_col) == F.col("_lk_year")) & (F.col(id_col) == F.col("_lk_id"))
    return df.join(F.broadcast(names), cond, "left").drop("_lk_year", "_lk_id")


def decode_canonical(df: DataFrame, code_lookups: DataFrame, lookup_name: str, id_col: str,
                     name_as: str, code_as: str | None = None) -> DataFrame:
    lk = canonical_lookup(code_lookups, lookup_name)
    cols = [F.col("code_id").alias("_lk_id"), F.col("name").alias(name_as)]
    if code_as:
        cols.append(F.col("code").alias(code_as))
    lk = F.broadcast(lk.select(*cols))
    return df.join(lk, F.col(id_col) == F.col("_lk_id"), "left").drop("_lk_id")


def batch_order_key() -> Column:
    """Sort key of a batch in load order: batch year, then state position."""
    return F.col("batch_year") * F.lit(100) + state_rank(F.col("batch_state"))


def settled_lookups(code_lookups: DataFrame) -> DataFrame:
    """Rows in force after loading every batch in order, canonical copies for three lookups.

    The whole last batch of a lookup wins (a truncate-and-reload, not a per-id upsert): ids
    missing from that batch are gone even if earlier batches held them.
    """
    batches = (code_lookups
               .filter(F.col("batch_year").isNotNull() & (state_rank(F.col("batch_state")) > 0)
                       & ~F.col("lookup_name").isin(*CANONICAL_LOOKUPS))
               .withColumn("_order", batch_order_key()))
    last = batches.groupBy("lookup_name").agg(F.max("_order").alias("_order"))
    from_batches = batches.join(F.broadcast(last), ["lookup_name", "_order"], "left_semi")
    canonical = code_lookups.filter(F.col("lookup_name").isin(*CANONICAL_LOOKUPS)
                                    & (F.col("batch_state") == CANONICAL_STATE))
    cols = ["lookup_name", "code_id", "code", "name", "description"]
    return from_batches.select(*cols).unionByName(canonical.select(*cols))
