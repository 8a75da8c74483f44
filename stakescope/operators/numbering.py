"""Numbers in place of node names, for jobs that pass edges around many times.

A week, a ledger and an account key take some hundred bytes in every row of every
shuffle.  One number that stands for all three takes eight, and one column is also
quicker to sort and join by.  Names are put back at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakescope.operators.supersteps import KEY, Supersteps


# Bits left above an account's number for what orders the nodes of a graph.
RANK_BITS = 6


def number_nodes(steps: Supersteps, edges: DataFrame, keys: list[str] = KEY, ordered: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(names, numbered)``: (id, keys, node) of every end of an edge, and ``edges`` with numbers as ``src`` and ``dst``.

    A node has another number in every graph.  Numbers are hashes; should two nodes get
    the same one, all are numbered anew with another seed.  With ``ordered``, numbers
    rise with the names within each graph.
    """
    ends = edges.select(*keys, F.explode(F.array("src", "dst")).alias("node")).distinct()
    seed = 0
    while True:
        number = lambda end: F.xxhash64(F.lit(seed), *keys, end)
        found = ends.select(number("node").alias("id"), *keys, "node")
        if ordered:
            found = found.orderBy(*keys, "node").withColumn("place", F.monotonically_increasing_id())
        names = steps.save(found)
        if names.select("id").distinct().count() == names.count():
            break
        steps.drop(names)
        seed += 1
    numbered = edges.withColumns({"src": number("src"), "dst": number("dst")})
    if ordered:
        for end in ("src", "dst"):
            place = names.select(F.col("id").alias(end), F.col("place").alias(f"{end}_place"))
            numbered = numbered.join(place, end).drop(end).withColumnRenamed(f"{end}_place", end)
        names = names.select(F.col("place").alias("id"), *keys, "node")
    return names, numbered


def with_names(rows: DataFrame, names: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """``rows`` (node, ...) with the keys and the name of each node in place of its number."""
    return names.join(rows.withColumnRenamed("node", "id"), "id").select(*keys, "node", *[c for c in rows.columns if c != "node"])


class NumberedGraphs:
    """Many graphs whose nodes are numbers: the graph's in the upper bits, the account's in the lower ones.

    An account has the same number in every graph, so its name is kept once, however
    many weeks it was active in, and the graph of a node is read off its number.
    ``edges`` is (src, dst), ``accounts`` (account, name) and ``graphs`` (graph, keys).
    """

    def __init__(self, steps: Supersteps, edges: DataFrame, keys: list[str] = KEY):
        self.keys = keys
        place = F.row_number().over(Window.orderBy(*keys)) - 1
        self.graphs = steps.save(edges.select(*keys).distinct().withColumn("graph", place.cast("long")))
        self.bits = min(63 - self.graphs.count().bit_length(), 63 - RANK_BITS)
        ends, seed = edges.select(F.explode(F.array("src", "dst")).alias("name")).distinct(), 0
        while True:  # numbers are hashes; should two accounts get the same one, all are numbered anew
            number = lambda end, seed=seed: F.shiftrightunsigned(F.xxhash64(F.lit(seed), end), 64 - self.bits)
            self.accounts = steps.save(ends.select(number("name").alias("account"), "name"))
            if self.accounts.select("account").distinct().count() == self.accounts.count():
                break
            steps.drop(self.accounts)
            seed += 1
        self._number = number
        self.edges = steps.save(self.numbered(edges).select("src", "dst"))

    def _node(self, graph: Column, account: Column) -> Column:
        return F.shiftleft(graph, self.bits).bitwiseOR(account)

    def _with_graph(self, rows: DataFrame) -> DataFrame:
        own = self.graphs.select("graph", *[F.col(k).alias(f"{k}_") for k in self.keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in self.keys])
        return rows.join(F.broadcast(own), same).drop(*[f"{k}_" for k in self.keys])

    def numbered(self, rows: DataFrame) -> DataFrame:
        """``rows`` (keys, src, dst, ...) of the same graphs with numbers: (graph, src, dst, ...)."""
        end = lambda c: self._node(F.col("graph"), self._number(c))
        return self._with_graph(rows).drop(*self.keys).withColumns({"src": end("src"), "dst": end("dst")})

    def graph(self, node: str) -> Column:
        return F.shiftrightunsigned(node, self.bits)

    def account(self, node: str) -> Column:
        return F.col(node).bitwiseAND(F.lit((1 << self.bits) - 1))

    def rank(self, node: str, links: Column) -> Column:
        """A number that orders the nodes of one graph: by ``links``, in powers of two from most to fewest, then by account."""
        few = F.lit((1 << RANK_BITS) - 1) - F.length(F.bin(links))
        return F.shiftleft(few.cast("long"), self.bits).bitwiseOR(self.account(node))

    def ranked(self, rank: str, beside: str) -> Column:
        """The node with the given rank in the graph of the node ``beside``."""
        return self._node(self.graph(beside), self.account(rank))

    def nodes(self) -> DataFrame:
        """(node) of every end of an edge."""
        return self.edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()

    def numbers(self, named: DataFrame) -> DataFrame:
        """(node) of every row of ``named`` (keys, node) whose account and graph have an edge."""
        known = self._with_graph(named).join(self.accounts, F.col("node") == F.col("name"))
        return known.select(self._node(F.col("graph"), F.col("account")).alias("node"))

    def with_keys(self, rows: DataFrame) -> DataFrame:
        """``rows`` (graph, ...) with the keys in place of the graph's number."""
        return rows.join(F.broadcast(self.graphs), "graph").select(*self.keys, *[c for c in rows.columns if c != "graph"])

    def with_names(self, rows: DataFrame) -> DataFrame:
        """``rows`` (node, ...) with the keys and the name of each node in place of its number."""
        named = rows.withColumns({"graph": self.graph("node"), "account": self.account("node")}).join(self.accounts, "account")
        return self.with_keys(named.select("graph", F.col("name").alias("node"), *[c for c in rows.columns if c != "node"]))
