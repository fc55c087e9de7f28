"""Mailbox owners: which addresses belong to which person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrake.operators.extract import norm_address


def owner_addresses(owners: DataFrame) -> DataFrame:
    """Every (address, owner) pair: the primary address and all aliases, lower-cased and
    trimmed, with the owner's ``owner_id``, ``department`` and ``left_at``."""
    addrs = owners.select(
        "owner_id",
        "department",
        "left_at",
        F.explode(F.array_union(F.array(F.col("address")), F.coalesce(F.col("aliases"), F.array()))).alias("a"),
    )
    return addrs.select(norm_address(F.col("a")).alias("address"), "owner_id", "department", "left_at").distinct()


def address_owner(owners: DataFrame) -> DataFrame:
    """One owner per address (the smallest ``owner_id`` when several claim it):
    ``(address, owner_id, department)``."""
    pairs = owner_addresses(owners)
    best = pairs.groupBy("address").agg(F.min_by(F.struct("owner_id", "department"), "owner_id").alias("o"))
    return best.select("address", "o.owner_id", "o.department")
