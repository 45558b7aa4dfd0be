"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.operators.joins import lookup
from tidymart.sources.files import Scratch
from tidymart.sources.parquet import materialize


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, Scratch]:
    """Drop self-loops and duplicate edges, and return the materialized result with its scratch storage."""
    distinct_edges = (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    with Scratch(edges.sparkSession).gathering() as scratch:
        return materialize(distinct_edges), scratch


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the node with the lowest hash among itself and its neighbours."""
    min_endpoint = F.expr(
        f"least(struct(xxhash64(a, {seed}), a AS id), struct(xxhash64(b, {seed}), b AS id))"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))
    )


def _relabel_with_leaders(
    df: DataFrame, name: str, leaders: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    joined = lookup(df, leaders.toDF(name, "__leader"), name, keys_like=keys_like)
    return joined.withColumn(name, F.coalesce("__leader", name)).drop("__leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of the undirected edges ``(a, b)`` with its ``component``, a member node's id.

    Each iteration contracts every node into its leader, shrinking the graph by a constant factor on average. The
    iteration count is therefore logarithmic in component size regardless of diameter, and iterations get
    progressively cheaper. High-degree nodes only go through aggregations and lookups, which limits skew.
    """
    empty_labels, (edges, scratch), leader_maps = (
        edges.select("a", "b").limit(0),
        _simplify_edges(edges),
        [],
    )
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(leader_maps))
        contracted = _relabel_with_leaders(
            _relabel_with_leaders(edges, "a", leaders), "b", leaders, keys_like=edges
        )
        previous_scratch, (edges, scratch) = scratch, _simplify_edges(contracted)
        previous_scratch.release()
        leader_maps.append(leaders)
    scratch.release()

    labels = leader_maps.pop() if leader_maps else empty_labels
    for leader_map in reversed(leader_maps):
        labels = _relabel_with_leaders(leader_map, "leader", labels)
    return labels.toDF("node", "component")
