"""Group linked rows into near-duplicate clusters using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.operators.components import connected_components
from tabsift.operators.joins import lookup_join
from tabsift.workspace import materialize


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each linked ``node`` the minimum ``first_id`` in its component as ``component_id``."""
    linked_nodes = materialize(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(linked_nodes, component_ids, ["component"], "left").select(
        "node", "component_id"
    )
