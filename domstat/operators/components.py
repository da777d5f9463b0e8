"""Connected components of ids linked through shared keys.

Ids and link keys form a bipartite graph. Keys held by a single id link
nothing and are dropped first, so the rounds only carry ids that share a
key. Every remaining id starts with itself as its label; each round gives every key the smallest label among its ids, then every
id the smallest label among its keys, followed by one pointer-jumping step
(label of the label) that halves long chains. Rounds repeat until no label
changes, so the result is exact for any graph shape. All steps are
aggregations and equi-joins; a key shared by very many ids is reduced by
partial aggregation and split by adaptive skew-join handling. Lineage is cut
every few rounds with a reliable checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domstat.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame, node: str = "node", key: str = "key",
                         checkpoint_every: int = 3) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``links`` holds (node, key) rows; a NULL key links nothing but still
    keeps the node. Returns (node, component, component_size).
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = links.select(F.col(node).alias("node")).filter(F.col("node").isNotNull()).distinct()
    pairs = (
        links.select(F.col(node).alias("node"), F.col(key).alias("key"))
        .filter(F.col("node").isNotNull() & F.col("key").isNotNull())
        .distinct()
    )
    # Only keys held by two or more nodes link anything; every other node is
    # its own component, so the rounds run over the linked part alone.
    shared = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select("key")
    pairs = pairs.join(shared, "key", "left_semi").checkpoint()
    labels = pairs.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        key_label = pairs.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        via_keys = pairs.join(key_label, "key").groupBy("node").agg(F.min("klabel").alias("klabel"))
        stepped = (
            labels.join(via_keys, "node", "left")
            .select("node", F.least("label", F.coalesce("klabel", "label")).alias("label"))
        )
        # Pointer jumping: adopt the label of the current label.
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("p"), F.col("s.label") == F.col("p.node"), "left")
            .select(F.col("s.node").alias("node"),
                    F.least(F.col("s.label"), F.coalesce(F.col("p.label"), F.col("s.label"))).alias("label"))
        )
        jumped = jumped.checkpoint() if rounds % checkpoint_every == 0 else jumped.cache()
        changed = (
            jumped.alias("n").join(labels.alias("o"), "node")
            .filter(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels.unpersist()
        labels = jumped
        if changed == 0:
            break
    linked = labels.join(labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")), "label")
    return (
        nodes.join(linked, "node", "left")
        .select(
            "node",
            F.coalesce(F.col("label"), F.col("node")).alias("component"),
            F.coalesce(F.col("component_size"), F.lit(1).cast("bigint")).alias("component_size"),
        )
    )


def same_building_groups(houses: DataFrame) -> DataFrame:
    """Group house ids linked by identical, non-NULL latitude, longitude and address."""
    lat, lon, addr = F.col("latitude"), F.col("longitude"), F.col("address")
    key = F.when(lat.isNotNull() & lon.isNotNull() & addr.isNotNull(), F.struct(lat, lon, addr))
    links = houses.select(F.col("house_id").alias("node"), key.alias("key"))
    return connected_components(links).select(
        F.col("node").alias("house_id"), F.col("component").alias("group_id"), F.col("component_size").alias("group_size")
    )
