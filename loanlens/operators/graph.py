"""Clusters of accounts linked by a shared billing or a shared receipt.

Accounts are nodes; two accounts are linked when accounts rows share a billing_id or
payments rows share a receipt_id. Each shared key is turned into a *star*: every
account holding the key is linked to the smallest account holding it, so a key shared
by k accounts gives k - 1 edges instead of k² pairs, even for a key held by a large
share of all rows (the minimum is a map-side combined aggregate).

Connected components are then found by min-label propagation with pointer jumping:
each round gives the smallest label among a node's neighbours to the node and to the node
that is its label, then replaces every label by its label's label. Passing labels on to the
labels themselves joins whole clusters at once, so a long chain needs few rounds. Labels
only decrease and stay
inside the component, so the fixed point labels each component by its smallest
account id. Each round is checkpointed to the shared checkpoint folder, so a lost
executor recomputes one round, not the whole iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.book import LoanBook
from loanlens.session import cut_lineage


def _star_edges(df: DataFrame, key: str, node: str) -> DataFrame:
    pairs = df.where(F.col(key).isNotNull() & F.col(node).isNotNull()).select(key, node)
    # Most keys belong to one account and link nothing. The others are stored, since a join of
    # stored tables can be split where one key holds very many rows.
    ends = pairs.groupBy(key).agg(F.min(node).alias("centre"), F.max(node).alias("last"))
    centre = cut_lineage(ends.where("centre < last").drop("last"))
    return pairs.join(centre, key).where(F.col(node) != F.col("centre")).select(
        F.col(node).alias("src"), F.col("centre").alias("dst"))


def link_edges(book: LoanBook) -> DataFrame:
    """Undirected edges ``src, dst`` (both directions) between linked accounts."""
    e = _star_edges(book.accounts, "billing_id", "id").unionByName(
        _star_edges(book.payments, "receipt_id", "account_id")).distinct()
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of an undirected edge list ``src, dst``
    (both directions present); label = smallest node of the component.

    Rounds repeat until no label changes. Every round either lowers some label or
    ends the loop, and labels are bounded below, so the loop ends on every input
    without a round limit that could stop it early with wrong clusters."""
    edges = cut_lineage(edges)
    labels = cut_lineage(edges.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.first("src")).alias("label")))
    while True:
        nb = edges.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "nl"), "dst")
        nb_min = nb.groupBy(F.col("src").alias("node")).agg(F.min("nl").alias("nl"))
        offers = labels.join(nb_min, "node").select(F.explode(F.array(
            F.struct("node", F.least("label", "nl").alias("label")),
            F.struct(F.col("label").alias("node"), F.least("label", "nl").alias("label")))).alias("o"))
        step = offers.groupBy("o.node").agg(F.min("o.label").alias("label"))
        hop = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
            .alias("label"))
        new = cut_lineage(hop)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels


def linked_account_clusters(book: LoanBook) -> DataFrame:
    """``account_id, cluster_id, cluster_size`` for accounts in clusters of two or
    more; cluster_id is the smallest account id of the cluster."""
    labels = connected_components(link_edges(book))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("account_id"), F.col("label").alias("cluster_id"), "cluster_size")
