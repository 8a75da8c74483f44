"""Weekly structure of the transfer graphs: degree, assortativity, clustering, core.

All jobs read the weekly degree graphs of both ledgers (distinct directed
pairs; Casper any amount, Tezos fee-paying operations) and return one lazy
DataFrame covering every ledger and week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.operators import distances
from stakescope.operators import structure as st
from stakescope.operators.flows import component_edges, degree_edges
from stakescope.plans import sqlparts
from stakescope.sources.staged import materialize
from stakescope.sources.tables import read_table

KEY = st.KEY


def weekly_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weekly directed edges of both ledgers, written once per job."""
    edges = degree_edges(read_table(spark, data_dir, "transfers"), read_table(spark, data_dir, "transaction_ops"))
    return materialize(edges, "weekly-graph")


def weekly_component_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly edges between non-validator accounts (validators and bakers removed)."""
    edges = component_edges(
        read_table(spark, data_dir, "transfers"), read_table(spark, data_dir, "transaction_ops"),
        read_table(spark, data_dir, "validators"), read_table(spark, data_dir, "accounts"),
    )
    return materialize(edges, "component-graph")


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts have each total degree, per ledger and week."""
    return st.degree_histogram(weekly_graph(spark, data_dir))


def average_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count, edge count and 2E/N per ledger and week."""
    return st.average_degree(weekly_graph(spark, data_dir))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and edges of the non-validator graph used for components."""
    return st.graph_counts(weekly_component_graph(spark, data_dir))


def degree_assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of sender out-degree and receiver in-degree over weekly edges."""
    return st.degree_assortativity(weekly_graph(spark, data_dir))


def path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hops between accounts and hops within which 90 % of the pairs lie, per ledger and week."""
    return distances.path_lengths(weekly_graph(spark, data_dir))


def core_periphery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core size of the best discrete core-periphery split and the network size."""
    return st.core_periphery(weekly_graph(spark, data_dir))


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed clustering coefficient of every account in each weekly graph."""
    return st.local_clustering(weekly_graph(spark, data_dir))


def avg_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean directed clustering per ledger and week, zeros included."""
    return st.average_clustering(weekly_graph(spark, data_dir))


def random_graph_clustering(n: Column, p: Column) -> Column:
    """Expected mean clustering of a random graph of ``n`` nodes where each pair is linked with probability ``p``.

    A node with two or more neighbours expects ``p``, any other counts as 0.
    """
    q = 1 - p
    few = F.pow(q, n - 1) + (n - 1) * p * F.pow(q, F.greatest(n - 2, F.lit(0)))
    return F.when(n > 2, p * (1 - few)).otherwise(F.lit(0.0))


def er_baseline_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected clustering of a random graph with the week's node count and p = its mean clustering.

    A week's mean clustering far above ``er_avg_clustering`` marks structure
    that density alone doesn't explain.
    """
    n, p = F.col("n_nodes"), F.col("avg_clustering")
    return avg_clustering(spark, data_dir).select(
        *KEY, "n_nodes", p.alias("edge_probability"), (p * n * (n - 1) / 2).alias("er_edges"),
        random_graph_clustering(n, p).alias("er_avg_clustering"))


# Reference SQL (DuckDB, raw tables as views) used by the test suite.
_DEG = f"""{sqlparts.DEGREE_EDGES},
ends AS (SELECT ledger, period, src AS node, 1 AS o, 0 AS i FROM edges
         UNION ALL SELECT ledger, period, dst, 0, 1 FROM edges),
deg AS (SELECT ledger, period, node, sum(o) AS out_deg, sum(i) AS in_deg, sum(o) + sum(i) AS k
        FROM ends GROUP BY ALL)"""

DEGREE_HISTOGRAM_SQL = f"""
WITH {_DEG}
SELECT ledger, period, k, count(*) AS n_nodes FROM deg GROUP BY ALL
"""

AVERAGE_DEGREE_SQL = f"""
WITH {_DEG},
n AS (SELECT ledger, period, count(*) AS n_nodes FROM deg GROUP BY ALL),
e AS (SELECT ledger, period, count(*) AS n_edges FROM edges GROUP BY ALL)
SELECT ledger, period, n_nodes, n_edges, 2.0 * n_edges / n_nodes AS avg_degree FROM n JOIN e USING (ledger, period)
"""

GRAPH_VERTICES_SQL = f"""
WITH {sqlparts.COMPONENT_EDGES},
ends AS (SELECT ledger, period, src AS node FROM cedges UNION SELECT ledger, period, dst FROM cedges)
SELECT ledger, period, (SELECT count(*) FROM ends x WHERE x.ledger = e.ledger AND x.period = e.period) AS total_vertices,
       count(*) AS total_edges
FROM cedges e GROUP BY ledger, period
"""

DEGREE_ASSORTATIVITY_SQL = f"""
WITH {_DEG},
xy AS (
  SELECT e.ledger, e.period, CAST(a.out_deg AS HUGEINT) AS x, CAST(b.in_deg AS HUGEINT) AS y
  FROM edges e JOIN deg a ON a.ledger = e.ledger AND a.period = e.period AND a.node = e.src
               JOIN deg b ON b.ledger = e.ledger AND b.period = e.period AND b.node = e.dst
),
m AS (SELECT ledger, period, CAST(count(*) AS HUGEINT) AS n, sum(x) AS sx, sum(y) AS sy,
             sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy FROM xy GROUP BY ALL)
SELECT ledger, period, CAST(n AS BIGINT) AS n_edges,
       CASE WHEN n * sxx - sx * sx = 0 OR n * syy - sy * sy = 0 THEN NULL
            ELSE CAST(n * sxy - sx * sy AS DOUBLE)
                 / sqrt(CAST(n * sxx - sx * sx AS DOUBLE) * CAST(n * syy - sy * sy AS DOUBLE)) END AS assortativity
FROM m
"""

_UND = f"""{sqlparts.DEGREE_EDGES},
und AS (SELECT ledger, period, least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS w
        FROM edges WHERE src <> dst GROUP BY ALL),
nodes AS (SELECT ledger, period, src AS node FROM edges UNION SELECT ledger, period, dst FROM edges)"""

CORE_PERIPHERY_SQL = f"""
WITH {_UND},
d AS (SELECT ledger, period, node, count(*) AS d FROM
      (SELECT ledger, period, a AS node FROM und UNION ALL SELECT ledger, period, b FROM und) GROUP BY ALL),
r AS (SELECT ledger, period, d, row_number() OVER (PARTITION BY ledger, period ORDER BY d DESC) AS i FROM d),
core AS (SELECT ledger, period, count(*) FILTER (WHERE d >= i) AS core_count FROM r GROUP BY ALL),
size AS (SELECT ledger, period, count(*) AS network_size FROM nodes GROUP BY ALL)
SELECT ledger, period, coalesce(core_count, 0) AS core_count, network_size FROM size LEFT JOIN core USING (ledger, period)
"""

LOCAL_CLUSTERING_SQL = f"""
WITH {_UND},
tri AS (
  SELECT x.ledger, x.period, x.a AS n1, x.b AS n2, y.b AS n3, x.w * y.w * z.w AS p
  FROM und x JOIN und y ON x.ledger = y.ledger AND x.period = y.period AND x.a = y.a AND x.b < y.b
             JOIN und z ON z.ledger = x.ledger AND z.period = x.period AND z.a = x.b AND z.b = y.b
),
tw AS (SELECT ledger, period, node, sum(p) AS T FROM
       (SELECT ledger, period, n1 AS node, p FROM tri UNION ALL SELECT ledger, period, n2, p FROM tri
        UNION ALL SELECT ledger, period, n3, p FROM tri) GROUP BY ALL),
st AS (SELECT ledger, period, node, sum(w) AS t, count(*) FILTER (WHERE w = 2) AS m FROM
       (SELECT ledger, period, a AS node, w FROM und UNION ALL SELECT ledger, period, b, w FROM und) GROUP BY ALL)
SELECT n.ledger, n.period, n.node,
       CASE WHEN coalesce(tw.T, 0) = 0 THEN 0.0 ELSE tw.T / (st.t * (st.t - 1) - 2 * st.m) END AS clustering
FROM nodes n LEFT JOIN st USING (ledger, period, node) LEFT JOIN tw USING (ledger, period, node)
"""

AVG_CLUSTERING_SQL = f"""
SELECT ledger, period, count(*) AS n_nodes, avg(clustering) AS avg_clustering
FROM ({LOCAL_CLUSTERING_SQL}) c GROUP BY ALL
"""
