"""Groups of similar items: connected components and exact links inside groups of candidates.

Candidate search differs between operators; what follows it is the same. Items that share a key form candidate
groups, each group is verified in blocks of bounded size, and the verified links are joined to components. No step
writes all pairs of a group: a group of m items gives at most m - 1 edges for each pair of blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .hashing import mix

#: Shingles that one block of a candidate group holds on average; a task sees two blocks.
BLOCK_SHINGLES = 1_000_000
#: Bytes of numbers up to which a stored table is sent to every task instead of shuffling the texts that it joins.
SENT_BYTES = 32_000_000


def lookup(table: DataFrame, numbers: int | None = None) -> DataFrame:
    """A stored table of numbers, marked for broadcast if its size allows it; otherwise Spark shuffles both sides.

    numbers: how many the table holds, if it has others than one in each column of each row.
    """
    size = 8 * (table.count() * len(table.columns) if numbers is None else numbers)
    return F.broadcast(table) if size <= SENT_BYTES else table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), component being its smallest reachable node.

    Alternates large-star and small-star steps: each hangs the neighbours of a node below the smallest of them. Minima
    are pre-aggregated, so a node with very many neighbours is only a skewed join that adaptive execution splits.
    An edge with a null end is left out; an edge from a node to itself keeps that node as a component.
    """
    edges = materialize(edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL"))
    nodes = materialize(edges.select("a").union(edges.select("b")).distinct())
    down = lambda e: e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now = materialize(down(edges))
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        now = materialize(down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))))
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        tied = now.join(least, "a")
        now = materialize(down(tied.select("b", "m").toDF("a", "b").union(tied.select("a", "m").toDF("a", "b"))))
    return nodes.join(now, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))


def candidate_groups(keys: DataFrame) -> DataFrame:
    """(id, cluster) for items (id) that share a key (key) with another item, directly or through others."""
    centre = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b < most").drop("most")
    found = connected_components(keys.join(centre, "key").select(F.col("id").alias("a"), "b").distinct())
    return found.select(F.col("node").alias("id"), F.col("component").alias("cluster"))


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions starts[i] to starts[i] + counts[i] for all i, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def spanning_links(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between sets whose Jaccard similarity is percent / 100 or more, without those that close a circle.

    Candidates must share a token among the first tokens of both sets under three different orders of all tokens: two
    sets that are similar enough do so under any order. Only candidates that pass all three filters, are large enough
    and aren't connected yet are verified by exact intersection. With side given, only sets of different sides are
    compared. Empty sets link with nothing.
    """
    by_size = np.argsort([len(s) for s in sets], kind="stable")
    by_size = by_size[np.searchsorted([len(sets[i]) for i in by_size], 1) :]
    if len(by_size) < 2:
        return []
    size = np.array([len(sets[i]) for i in by_size])
    at = np.concatenate([[0], np.cumsum(size)])
    tokens, code, count = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True, return_counts=True)
    item = np.repeat(np.arange(len(size)), size)
    first = size - -(-percent * size // 100) + 1
    orders = []
    for least in ((tokens, count), (mix(tokens), count), (mix(~tokens), np.minimum(count, 8))):
        rank = np.empty(len(tokens), np.int64)
        rank[np.lexsort(least)] = np.arange(len(tokens))
        entry = np.lexsort((rank[code], item))
        entry = entry[(np.arange(len(code)) - at[item] < first[item]) & (count[code[entry]] > 1)]
        own = np.searchsorted(item[entry], np.arange(len(size) + 1))
        post = entry[np.argsort(code[entry], kind="stable")]
        bounds = np.searchsorted(code[post], np.arange(len(tokens) + 1))
        orders.append((code[entry], own, item[post], bounds))
    side = None if side is None else side[by_size]
    group, members, links = np.arange(len(size)), {}, []
    seen, mark = np.zeros(len(size), bool), np.zeros(len(tokens), bool)
    for i in range(1, len(size)):
        near = None
        for codes, own, items, bounds in orders:
            mine = codes[own[i] : own[i + 1]]
            found = items[_ragged(bounds[mine], bounds[mine + 1] - bounds[mine])] if len(mine) else mine
            if near is None:
                seen[found] = True
                near = np.flatnonzero(seen[:i]) if 8 * len(found) > i else np.unique(found[found < i])
                near = near[(percent * size[i] <= 100 * size[near]) & (group[near] != group[i])]
                if side is not None:
                    near = near[side[near] != side[i]]
            else:
                seen[found] = True
                near = near[seen[near]]
            seen[found] = False
            if not len(near):
                break
        if not len(near):
            continue
        mark[code[at[i] : at[i + 1]]] = True
        hits = np.concatenate([[0], np.cumsum(mark[code[_ragged(at[near], size[near])]])])
        ends = np.cumsum(size[near])
        both = hits[ends] - hits[ends - size[near]]
        mark[code[at[i] : at[i + 1]]] = False
        for j in near[100 * both >= percent * (size[i] + size[near] - both)].tolist():
            if group[j] != group[i]:
                one, other = sorted((members.pop(int(group[k]), [k]) for k in (i, j)), key=len)
                group[one] = group[other[0]]
                members[int(group[other[0]])] = other + one
                links.append((int(by_size[i]), int(by_size[j])))
    return links


def exact_links(items: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect the items (id, cluster, grams) of each cluster whose sets are similar.

    The edges connect exactly the items that all links would. Clusters over BLOCK_SHINGLES are split by a hash of the
    id into blocks, and each pair of blocks is a group of its own. Small clusters share groups, as each group has its
    cost; links between clusters are as right as those within.
    """
    total = items.agg(F.sum(F.size("grams"))).first()[0] or 0
    parts = items.groupBy("cluster").agg(F.ceil(F.sum(F.size("grams")) / BLOCK_SHINGLES).cast("int").alias("parts"))
    blocks = (
        items.join(parts.where("parts > 1"), "cluster", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "grams", "parts")
        .withColumn("cluster", F.when(F.col("parts") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(total // (BLOCK_SHINGLES // 8) + 1))))
        .withColumn("split", F.col("parts") > 1)
        .drop("parts")
    )

    def link(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("id")
        ids, across = block["id"].to_numpy(), block["low"].iat[0] != block["high"].iat[0]
        sets = [np.asarray(g, np.int64).view(np.uint64) for g in block["grams"]]
        found = spanning_links(sets, percent, block["own"].to_numpy() if across else None)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    return blocks.groupBy("split", "cluster", "low", "high").applyInPandas(link, "a long, b long")

