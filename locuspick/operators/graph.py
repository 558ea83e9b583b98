"""Iterative graph jobs on the gene network: connected components and seed distances.

Both iterate joins and aggregates on DataFrames; the driver only sees one
number per round (to stop).  Every round is cut from its lineage with a
reliable ``checkpoint()`` in the session's shared checkpoint folder, so a lost
executor costs one round, never the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.session import shared_work_dir


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets; for others with a chance of about 2^-100."""
    digest = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(digest), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its closed neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(low, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lower = both.where(F.col("b") < F.col("a"))
    low = lower.groupBy("a").agg(F.min("b").alias("m"))
    moved = lower.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
        .where(F.col("a") != F.col("b"))
    return moved.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of the edges ``(a, b)``; component = the smallest node reached.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) turn every component into
    a star around its smallest node.  Rounds go on until nothing changes, which
    takes O(log² n) of them.  Edges from a node to itself are passed over.
    """
    shared_work_dir(edges.sparkSession)
    edges = (edges.where(F.col("a") != F.col("b"))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint())
    before, now = None, _fingerprint(edges)
    while before != now:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, now = now, _fingerprint(edges)
    # Every edge is now (node, its component's smallest node).
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))


def connected_components(pairs: DataFrame) -> DataFrame:
    """``(Gene, component, size)``: component = smallest Gene of the component in byte order.

    A gene linked only to itself is a component of 1.
    """
    linked = component_labels(pairs.select(F.col("Gene").alias("a"), F.col("neighbour").alias("b"))).withColumnRenamed("node", "Gene")
    alone = (pairs.where(F.col("Gene") == F.col("neighbour")).select("Gene").distinct()
             .join(linked, "Gene", "left_anti").withColumn("component", F.col("Gene")))
    labels = linked.unionByName(alone)
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("Gene", "component", "size")


def seed_hop_distance(pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(Gene, hops)``: fewest neighbour steps to any seed, by a breadth-first search from all seeds.

    In an undirected network a neighbour of a gene at distance k lies at
    distance k − 1, k or k + 1, so each round expands only the newest frontier
    and removes the current and previous frontiers; no round touches the genes
    reached earlier.  Rounds go on until no new gene is reached.  The answer is the union of the frontiers.
    """
    shared_work_dir(pairs.sparkSession)
    edges = pairs.select("Gene", "neighbour").checkpoint()
    frontier = (seeds.join(edges, "Gene", "left_semi").select("Gene").distinct()
                .withColumn("hops", F.lit(0)).checkpoint())
    levels = [frontier]
    previous = frontier.limit(0)
    hops = 0
    while frontier.take(1):
        hops += 1
        step = (edges.join(frontier.select("Gene"), "Gene", "left_semi")
                .select(F.col("neighbour").alias("Gene")).distinct()
                .join(frontier.select("Gene"), "Gene", "left_anti")
                .join(previous.select("Gene"), "Gene", "left_anti")
                .withColumn("hops", F.lit(hops)))
        previous, frontier = frontier, step.checkpoint()
        levels.append(frontier)
    reached = levels[0]
    for level in levels[1:]:
        reached = reached.unionByName(level)
    return reached.select("Gene", F.col("hops").cast("int").alias("hops"))


def random_walk_with_restart(pairs: DataFrame, seeds: DataFrame, restart: float, error: float) -> DataFrame:
    """``(Gene, is_seed, visit_share)``: long-run share of a walk's steps at each gene.

    The walk starts at a seed, moves to a random neighbour, and returns to a
    random seed with probability ``restart`` at every step.  Each round adds the
    next step of the walk.  What all later steps can still add to a gene is at
    most the largest (mass / degree) of the last step, times its degree and a
    geometric factor; rounds end when that is within ``error`` of every gene
    reached and no new gene is.
    """
    shared_work_dir(pairs.sparkSession)
    edges = pairs.select("Gene", "neighbour").checkpoint()
    marked = seeds.select("Gene").distinct().withColumn("is_seed", F.lit(True))
    genes = (edges.groupBy("Gene").agg(F.count("*").alias("degree")).join(marked, "Gene", "left")
             .withColumn("is_seed", F.coalesce("is_seed", F.lit(False))).checkpoint())
    n_seeds = genes.where("is_seed").count()
    start = F.when(F.col("is_seed"), F.lit(restart / max(n_seeds, 1))).otherwise(F.lit(0.0))
    state = genes.withColumn("step", start).withColumn("share", start).checkpoint()
    move = 1 - restart
    reached = 0
    while n_seeds:
        sent = state.where("step > 0").select("Gene", (F.lit(move) * F.col("step") / F.col("degree")).alias("part"))
        received = (edges.join(sent, "Gene").groupBy("neighbour").agg(F.sum("part").alias("next"))
                    .withColumnRenamed("neighbour", "Gene"))
        state = (state.join(received, "Gene", "left").withColumn("step", F.coalesce("next", F.lit(0.0)))
                 .withColumn("share", F.col("share") + F.col("step")).drop("next").checkpoint())
        rate, least, now = state.agg(F.max(F.col("step") / F.col("degree")),
                                     F.min(F.when(F.col("share") > 0, F.col("share") / F.col("degree"))),
                                     F.count_if(F.col("share") > 0)).first()
        if now == reached and rate * move / restart <= error / 2 * least:
            break
        reached = now
    return state.select("Gene", "is_seed", F.col("share").alias("visit_share"))
