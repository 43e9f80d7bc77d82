"""Connected components of an arbitrary graph using randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from voxelgrove.llm.shuffles import checkpoint_to_scratch

_EDGE_COLUMNS = ("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each 64-bit node id in the `(node, other)` edges. Connected nodes share a root.

    In each round, every node selects the minimum-hash node among itself and its neighbours as its leader, and
    nodes with the same leader are merged. This shrinks the node count by a constant factor, so the number of
    rounds is logarithmic even for a path graph. Each root is a member of its component.
    """
    edges = checkpoint_to_scratch(edges.distinct())
    leaders_by_round = []
    while not edges.isEmpty():
        leaders = checkpoint_to_scratch(_select_leaders(edges, len(leaders_by_round)))
        leaders_by_round.append(leaders)
        for endpoint in _EDGE_COLUMNS:
            edges = (
                edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
        non_loop_edges = edges.filter(col("node") != col("other"))
        edges = checkpoint_to_scratch(
            non_loop_edges.select(
                greatest(*_EDGE_COLUMNS).alias("node"),
                least(*_EDGE_COLUMNS).alias("other"),
            ).distinct()
        )

    roots = (
        leaders_by_round.pop()
        if leaders_by_round
        else edges.withColumnRenamed("other", "root")
    )
    for leaders in reversed(leaders_by_round):
        leader_roots = roots.select(
            col("node").alias("root"), col("root").alias("above")
        )
        roots = leaders.join(leader_roots, "root", "left").select(
            "node", coalesce("above", "root").alias("root")
        )
    return roots


def _select_leaders(edges: DataFrame, salt: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(salt), endpoint).alias("hash"), col(endpoint).alias("node")
            )
            for endpoint in _EDGE_COLUMNS
        )
    )
    candidates = edges.select(
        min_endpoint.alias("offer"), explode(array(*_EDGE_COLUMNS)).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("root"))
