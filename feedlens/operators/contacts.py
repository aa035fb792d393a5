"""The contact graph of users who message each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode

from feedlens.lineage import materialize
from feedlens.operators.components import connected_components, undirected_edge
from feedlens.operators.joins import salted_join


def find_mutual_contacts(messages: DataFrame) -> DataFrame:
    """Return one edge (``low``, ``high``) per pair of users with messages in both directions."""
    is_low_to_high = col("user_id") < col("receiver_id")
    return (
        messages.filter(col("user_id") != col("receiver_id"))
        .groupBy(*undirected_edge("user_id", "receiver_id"))
        .agg((bool_or(is_low_to_high) & bool_or(~is_low_to_high)).alias("is_mutual"))
        .filter("is_mutual")
        .drop("is_mutual")
    )


def find_contact_clusters(edges: DataFrame) -> DataFrame:
    """Return the contact count, cluster ID (lowest user ID) and cluster size per user with an edge."""
    edges = materialize(edges)
    endpoints = edges.select(explode(array("low", "high")).alias("node"))
    degrees = endpoints.groupBy("node").agg(count("*").alias("contacts"))
    members = materialize(degrees.join(connected_components(edges), "node"))
    cluster_stats = members.groupBy("label").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return salted_join(members, cluster_stats, ["label"]).select(
        col("node").alias("user_id"), "contacts", "cluster_id", "cluster_size"
    )
