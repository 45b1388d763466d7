"""Address clustering by connected components of the value flow graph."""

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import exprs
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup


def address_clusters(flows: DataFrame) -> DataFrame:
    """Assign each address to a cluster, identified by its smallest address. Flow direction and time are ignored."""
    members = connected_components(flows, "from_address", "to_address", ["network"])
    clusters = members.groupBy("leader", "network").agg(
        *exprs("min(node) AS cluster_id", "count(*) AS cluster_size")
    )
    return lookup(members, clusters, ["leader", "network"]).selectExpr(
        "network", "node AS address", "cluster_id", "cluster_size"
    )
