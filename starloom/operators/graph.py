"""Connected components of a bipartite record-token graph.

Records that share a token (a phone number, a name and address) are linked, and components
are the sets of records connected through chains of shared tokens.  Each component is labelled
by its smallest record id, found by alternating minimum-label propagation: every token takes
the smallest label of its records, then every record the smallest label of its tokens, and
then the label of its label (pointer jumping, so a long chain of links is spanned in a number
of rounds that grows with the logarithm of its length), until no label changes.  Each round is
two grouped aggregations, partially combined before they are shuffled; the lookups of a token or
label shared by a large share of the records are dealt over many tasks, and the pairs within a
group are never enumerated.  Labels are checkpointed to the shared folder every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .joins import hot_keys, join_unique


def connected_components(edges: DataFrame, node: str, token: str) -> DataFrame:
    """``edges`` has one row per (node, token) link; returns (node, component) for linked nodes."""
    shared_dir(edges.sparkSession)
    links = edges.select(F.col(node).alias("__n"), F.col(token).alias("__t")).distinct().checkpoint()
    labels = links.select("__n").distinct().withColumn("__label", F.col("__n")).checkpoint()
    hot_tokens = hot_keys(links, "__t")
    changed = True
    while changed:
        token_labels = links.join(labels, "__n").groupBy("__t").agg(F.min("__label").alias("__tl"))
        proposed = join_unique(links, token_labels, "__t", hot_tokens).groupBy("__n").agg(F.min("__tl").alias("__new"))
        stepped = labels.join(proposed, "__n", "left").select(
            "__n", "__label", F.least("__label", F.coalesce("__new", "__label")).alias("__next")).checkpoint()
        # Pointer jumping: take the label of the node the new label names.
        hops = stepped.select(F.col("__n").alias("__next"), F.col("__next").alias("__hop"))
        updated = join_unique(stepped, hops, "__next", hot_keys(stepped, "__next")).select(
            "__n", F.least("__next", F.coalesce("__hop", "__next")).alias("__new_label"), "__label")
        updated = updated.select(
            "__n", F.col("__new_label").alias("__label"),
            (F.col("__new_label") < F.col("__label")).alias("__changed")).checkpoint()
        changed = not updated.where("__changed").isEmpty()
        labels = updated.drop("__changed")
    return labels.select(F.col("__n").alias(node), F.col("__label").alias("component"))
