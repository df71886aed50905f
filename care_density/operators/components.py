"""Connected components of records linked through shared values.

Records are linked when they share a group (a phone number, a name within a
ZIP, ...).  Rather than every pair of records in a group, which is quadratic in
a large group, each record is linked to the least record of its groups.  Then
every record points to a smaller one it is connected with, and each round

    hooks:      a record's pointer takes the least grandparent among neighbours,
    shortcuts:  a record points to its parent's parent,

so the trees of pointers halve in depth and the number of rounds grows with the
logarithm of the longest chain.  All steps are joins and aggregations with
map-side partial combine.  Each round is checkpointed to the shared folder,
which keeps the plan short and lets a lost executor recompute one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from care_density.session import work_root


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """(node, component) for every row of ``nodes`` (column ``node``).

    ``memberships`` has (node, group).  ``component`` is the least node of
    the component in the column's ordering; a node without groups is its own
    component."""
    work_root(nodes.sparkSession)
    members = memberships.select("node", "group").where(
        F.col("node").isNotNull() & F.col("group").isNotNull())
    least = members.groupBy("group").agg(F.min("node").alias("to"))
    links = (members.join(least, "group").where("node != to")
             .select(F.explode(F.array(F.struct("node", "to"),
                                       F.struct(F.col("to").alias("node"), F.col("node").alias("to"))))
                     .alias("link")).select("link.*").distinct().checkpoint())
    pointers = (links.groupBy("node").agg(F.min("to").alias("_to"))
                .select("node", F.least("node", "_to").alias("parent")).checkpoint())
    while True:
        parents = pointers.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        jumped = pointers.join(parents, "parent").select("node", "parent", "grand")
        offers = (links.join(jumped.select(F.col("node").alias("to"), F.col("grand").alias("offer")), "to")
                  .groupBy("node").agg(F.min("offer").alias("offer")))
        offered = jumped.join(offers, "node")
        # Each record passes its best offer to its parent and keeps it itself.
        proposals = offered.select(F.explode(F.array(
            F.struct("node", F.least("offer", "grand").alias("parent")),
            F.struct(F.col("parent").alias("node"), F.col("offer").alias("parent")))).alias("p"))
        moved = Observation()
        updated = (proposals.select("p.*").groupBy("node").agg(F.min("parent").alias("_new"))
                   .join(pointers, "node")
                   .select("node", F.least("_new", "parent").alias("parent"),
                           (F.col("_new") < F.col("parent")).alias("_moved"))
                   .observe(moved, F.count_if(F.col("_moved")).alias("n")).checkpoint())
        pointers = updated.drop("_moved")
        if moved.get["n"] == 0:
            return (nodes.select("node").distinct().join(pointers, "node", "left")
                    .select("node", F.coalesce("parent", "node").alias("component")))
