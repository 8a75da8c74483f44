"""Structural measures of weekly transfer graphs, all weeks in one plan.

Input edge tables are distinct directed pairs ``(ledger, period, src, dst)``.
Degrees come from one grouped count over both edge ends.  Triangles are
listed with the degree-ordered orientation: every undirected edge points from
its lower-ranked end (fewer neighbours, then key) to the higher one, so a hub
has few outgoing edges and the wedge join stays within O(E^1.5) rows instead
of squaring the hub's neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakescope.operators.numbering import NumberedGraphs
from stakescope.operators.supersteps import KEY, Supersteps

BIG = "decimal(38,0)"


def node_degrees(edges: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """(keys, node, out_deg, in_deg, degree) over distinct directed edges.

    A self-loop adds one to both the in- and the out-degree.
    """
    ends = edges.select(*keys, F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.select(*keys, F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    return (
        ends.groupBy(*keys, "node")
        .agg(F.sum("o").cast("long").alias("out_deg"), F.sum("i").cast("long").alias("in_deg"))
        .withColumn("degree", F.col("out_deg") + F.col("in_deg"))
    )


def degree_histogram(edges: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """(keys, k, n_nodes): how many nodes have total degree k."""
    return (
        node_degrees(edges, keys)
        .groupBy(*keys, F.col("degree").alias("k"))
        .agg(F.count(F.lit(1)).alias("n_nodes"))
    )


def average_degree(edges: DataFrame, keys: list[str] = KEY) -> DataFrame:
    nodes = node_degrees(edges, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_nodes"))
    n_edges = edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_edges"))
    return nodes.join(n_edges, keys).select(
        *keys, "n_nodes", "n_edges", (2.0 * F.col("n_edges") / F.col("n_nodes")).alias("avg_degree")
    )


def graph_counts(edges: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """(keys, total_vertices, total_edges) of a weekly edge table."""
    return average_degree(edges, keys).select(
        *keys, F.col("n_nodes").alias("total_vertices"), F.col("n_edges").alias("total_edges")
    )


def degree_assortativity(edges: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Pearson correlation of source out-degree and target in-degree over edges.

    Sums are exact decimals; the coefficient is null when either variance
    term is zero (a constant degree on one side).
    """
    deg = node_degrees(edges, keys)
    out_deg = deg.select(*keys, F.col("node").alias("src"), F.col("out_deg").alias("x"))
    in_deg = deg.select(*keys, F.col("node").alias("dst"), F.col("in_deg").alias("y"))
    xy = edges.join(out_deg, [*keys, "src"]).join(in_deg, [*keys, "dst"])
    x, y = F.col("x").cast(BIG), F.col("y").cast(BIG)
    m = xy.groupBy(*keys).agg(
        F.count(F.lit(1)).cast(BIG).alias("n"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"),
    )
    num = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    fx = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    fy = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    r = F.when((fx == 0) | (fy == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / F.sqrt(fx.cast("double") * fy.cast("double"))
    )
    return m.select(*keys, F.col("n").cast("long").alias("n_edges"), r.alias("assortativity"))


def undirected_simple(edges: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """(keys, a, b, w) with a < b and w = number of directions linking them."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(*keys, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .groupBy(*keys, "a", "b")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def core_periphery(edges: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Core size of the best discrete core-periphery split and network size.

    For the undirected simple graph the optimal core holds the nodes of
    highest degree while ``d_(i) >= i``, i.e. the h-index of the degree
    sequence.  It is read off the degree histogram (at most ~2 sqrt(E)
    distinct degrees per week): ``max_d min(d, #{nodes with degree >= d})``.
    """
    und = undirected_simple(edges, keys)
    deg = (
        und.select(*keys, F.col("a").alias("node")).unionByName(und.select(*keys, F.col("b").alias("node")))
        .groupBy(*keys, "node").agg(F.count(F.lit(1)).alias("d"))
    )
    hist = deg.groupBy(*keys, "d").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, 0)
    core = (
        hist.withColumn("at_least", F.sum("c").over(w))
        .groupBy(*keys)
        .agg(F.max(F.least(F.col("d"), F.col("at_least"))).alias("core_count"))
    )
    size = (
        edges.select(*keys, F.col("src").alias("node")).unionByName(edges.select(*keys, F.col("dst").alias("node")))
        .distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("network_size"))
    )
    return size.join(core, keys, "left").select(
        *keys, F.coalesce("core_count", F.lit(0)).cast("long").alias("core_count"), "network_size"
    )


def numbered_core(graphs: NumberedGraphs) -> DataFrame:
    """``core_periphery`` of graphs whose nodes are numbered."""
    return graphs.with_keys(core_periphery(graphs.edges.withColumn("graph", graphs.graph("src")), ["graph"]))


def triangles(und: DataFrame, degrees: DataFrame, link: str, keys: list[str] = KEY) -> DataFrame:
    """Every triangle of the undirected edges (keys, a, b, link) once: (keys, u, v1, v2) with v1 < v2.

    ``degrees`` (keys, node, d) holds the neighbours of each node.  The column ``link``
    comes back for the edges u-v1, u-v2 and v1-v2, as ``link`` followed by 1, 2 and 3.
    """
    rank_a = degrees.select(*keys, F.col("node").alias("a"), F.col("d").alias("da"))
    rank_b = degrees.select(*keys, F.col("node").alias("b"), F.col("d").alias("db"))
    ranked = und.join(rank_a, [*keys, "a"]).join(rank_b, [*keys, "b"])
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        *keys,
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        link,
    )
    o1 = oriented.select(*keys, "u", F.col("v").alias("v1"), F.col(link).alias(f"{link}1"))
    o2 = oriented.select(*keys, "u", F.col("v").alias("v2"), F.col(link).alias(f"{link}2"))
    wedges = o1.join(o2, [*keys, "u"]).where(F.col("v1") < F.col("v2"))
    closing = und.select(*keys, F.col("a").alias("v1"), F.col("b").alias("v2"), F.col(link).alias(f"{link}3"))
    return wedges.join(closing, [*keys, "v1", "v2"])


def _clustering(steps: Supersteps, graphs: NumberedGraphs) -> DataFrame:
    """(node, clustering) of every node on a triangle; all others have 0."""
    und = steps.save(undirected_simple(graphs.edges, []))
    ends = und.select(F.col("a").alias("node"), "w").unionByName(und.select(F.col("b").alias("node"), "w"))
    stats = steps.save(ends.groupBy("node").agg(
        F.count(F.lit(1)).alias("d"),
        F.sum("w").alias("t"),
        F.sum(F.when(F.col("w") == 2, 1).otherwise(0)).alias("m"),
    ))
    tri = triangles(und, stats, "w", []).select("u", "v1", "v2", (F.col("w1") * F.col("w2") * F.col("w3")).alias("p"))
    corners = (
        tri.select(F.explode(F.array("u", "v1", "v2")).alias("node"), "p")
        .groupBy("node").agg(F.sum("p").alias("tri_w"))
    )
    denom = F.col("t") * (F.col("t") - 1) - 2 * F.col("m")
    return stats.join(corners, "node").select("node", F.try_divide(F.col("tri_w").cast("double"), denom.cast("double")).alias("clustering"))


def local_clustering(edges: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Directed clustering coefficient of every endpoint (self-loops ignored).

    With ``w(a, b)`` the number of directions linking a and b, a triangle
    {a, b, c} adds ``w_ab w_ac w_bc`` to the triangle weight T of each of its
    corners; ``c = T / (t (t - 1) - 2 m)`` with t the in- plus out-degree and
    m the reciprocal neighbours, and 0 when T = 0.
    """
    steps = Supersteps(edges.sparkSession, "clustering")
    graphs = NumberedGraphs(steps, edges, keys)
    found = graphs.nodes().join(_clustering(steps, graphs), "node", "left").fillna(0.0, ["clustering"])
    return graphs.with_names(found)


def average_clustering(edges: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """(keys, n_nodes, avg_clustering) of every graph, zeros included."""
    steps = Supersteps(edges.sparkSession, "clustering")
    return numbered_clustering(steps, NumberedGraphs(steps, edges, keys))


def numbered_clustering(steps: Supersteps, graphs: NumberedGraphs) -> DataFrame:
    """``average_clustering`` of graphs whose nodes are numbered."""
    own = graphs.graph("node").alias("graph")
    total = graphs.nodes().groupBy(own).agg(F.count(F.lit(1)).alias("n_nodes"))
    found = steps.save(_clustering(steps, graphs).groupBy(own).agg(F.sum("clustering").alias("sum")))
    return graphs.with_keys(total.join(found, "graph", "left").select(
        "graph", "n_nodes", (F.coalesce("sum", F.lit(0.0)) / F.col("n_nodes")).alias("avg_clustering")))
