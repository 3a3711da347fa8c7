"""Groups whose members can be groups themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.operators.tables import cut_lineage


def expanded_members(members: DataFrame) -> DataFrame:
    """Every item that a group stands for: group_id, item_id, depth.

    ``members`` has one row per group_id and member_id.  A member that is a group's id is that group, any other
    one that is not NULL is an item.  ``depth`` is the smallest number of groups opened to reach the item.  Each
    step opens the groups found in the last one and forgets those already opened, so groups that contain
    themselves end as well.
    """
    members = cut_lineage(members.distinct())
    groups = members.select(F.col("group_id").alias("member_id")).distinct()
    inner = members.join(groups, "member_id", "left_semi").select(F.col("group_id").alias("at"), F.col("member_id").alias("next"))
    items = members.join(groups, "member_id", "left_anti").where("member_id IS NOT NULL").select(
        F.col("group_id").alias("at"), F.col("member_id").alias("item_id"))
    found = opened = groups.select(F.col("member_id").alias("group_id"), F.col("member_id").alias("at"), F.lit(1).alias("depth"))
    while True:
        found = cut_lineage(found.join(inner, "at").select("group_id", F.col("next").alias("at"), (F.col("depth") + 1).alias("depth"))
                            .distinct().join(opened, ["group_id", "at"], "left_anti"))
        if found.isEmpty():
            break
        opened = opened.unionByName(found)
    return opened.join(items, "at").groupBy("group_id", "item_id").agg(F.min("depth").alias("depth"))
