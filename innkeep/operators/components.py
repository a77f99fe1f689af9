"""Connected components of records linked through shared values.

Records are linked when they share a token (a normalised name, an address, ...). Instead of
emitting every pair of records that share a token - quadratic in the size of a popular
token - the graph is kept bipartite, record -> token, and labels are propagated both ways:
each token takes the smallest label among its records, each record the smallest label among
its tokens. Every round is two grouped aggregations; the loop stops when no label changes,
after at most (component diameter) rounds. Labels are checkpointed each round so the plan
does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.session import shared_dir


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Component of every node.

    ``nodes`` has a column ``node``; ``links`` has ``node`` and ``token`` (NULL tokens ignored).
    Returns ``(node, component)`` where ``component`` is the smallest node id in the component.
    Labels only decrease, so the loop ends after at most (longest shortest path) rounds.
    """
    shared_dir(nodes.sparkSession)  # checkpoints below go to the cluster's shared folder
    links = links.where(F.col("token").isNotNull()).select("node", "token").distinct().checkpoint(eager=True)
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint(eager=True)
    while True:
        token_label = (links.join(labels, "node")
                       .groupBy("token").agg(F.min("label").alias("token_label")))
        node_label = (links.join(token_label, "token")
                      .groupBy("node").agg(F.min("token_label").alias("via_token")))
        updated = (labels.join(node_label, "node", "left")
                   .select("node", F.least("label", F.coalesce("via_token", "label")).alias("label"),
                           (F.col("via_token") < F.col("label")).alias("changed")))
        updated = updated.checkpoint(eager=True)
        changed = updated.where("changed").limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")
