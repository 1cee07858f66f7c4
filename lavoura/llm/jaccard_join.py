"""Self-join of documents on the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import candidate_groups, connected_components, exact_links, lookup
from .hashing import mix, shingle_sets

#: Part of all tokens that come first in the order of tokens; most documents need only these in the search.
FRONT = 0.4
#: Bits of a hash that the search uses. Shingles that share them only add candidates, which the exact check drops.
TOKEN_BITS = 48


def _signature(grams: np.ndarray) -> int:
    """One signed 64-bit value for a set of hashes."""
    return int(mix(np.array([np.sum(mix(grams + np.uint64(len(grams))))], np.uint64)).view(np.int64)[0])


def _list(values: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([np.empty(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32), flat)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, width: int = 5) -> DataFrame:
    """One row for each document: id, number of shingles and the smallest id reachable by links.

    Two documents link when their sets of shingles have a Jaccard similarity of percent / 100 or more. Shingles are runs
    of width words, letters A-Z lower-cased; a shorter text is one shingle. Texts that are null or have no words
    have no shingles and link with nothing: they are components of their own. Rows with a null id take part and
    count as components only where no linked row has an id. Other columns are ignored.

    Search: equal sets are reduced to one. Under an order of all tokens that puts rare ones first, similar sets share
    one of their first tokens, and a token of one set only finds nothing, so most documents drop out here. Those
    that share a first token form candidate groups, in which further orders of tokens filter the pairs before an exact
    check. To count fewer tokens, FRONT of all tokens, drawn by hash, precede the others in the order, and a
    document sends the others only if it has too few of these.
    """
    need = lambda n: n - -(-percent * n // 100) + 1
    front = int(FRONT * 2**TOKEN_BITS)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = list(shingle_sets(part.column(1).to_pylist(), width))
                short = [s >> np.uint64(64 - TOKEN_BITS) for s in sets]
                early = [s[s < np.uint64(front)] for s in short]
                sent = [s if len(e) < need(len(s)) else e for s, e in zip(short, early, strict=True)]
                counts = [pa.array([f(s) for s in x], pa.int64()) for f, x in ((len, sets), (len, early), (_signature, sets))]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, _list(sent)], ["doc", "n", "early", "signature", "tokens"])

    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sets = materialize(source.mapInArrow(tokens, "doc long, n long, early long, signature long, tokens array<long>").withColumn("id", F.monotonically_increasing_id()))
    distinct = materialize(sets.where("n > 0").groupBy("signature").agg(F.min("id").alias("id"), F.min("doc").alias("doc"), F.count("*").alias("copies")))
    copies = materialize(sets.select("signature", "id").join(distinct.where("copies > 1").select("signature", F.col("id").alias("kept")), "signature").where("id <> kept").select("id"))
    single = sets.where("n > 0").join(copies, "id", "left_anti")

    token = single.select("id", F.explode("tokens").alias("token"))
    common = token.groupBy("token").agg(F.count("*").alias("found")).where("found > 1")
    shared = token.join(common, "token").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("found", "token"))).alias("shared"))
    # Tokens of one set only come before the shared ones, and late tokens after all early ones.
    keys = (
        shared.join(single.select("id", "n", "early", F.size("tokens").alias("sent")), "id")
        .withColumn("first", F.expr(f"n - (({percent} * n + 99) div 100) + 1"))
        .withColumn("soon", F.filter("shared", lambda x: x["token"] < front))
        .withColumn("late", F.filter("shared", lambda x: x["token"] >= front))
        .withColumn("soon", F.expr("slice(soon, 1, int(greatest(0, first - early + size(soon))))"))
        .withColumn("late", F.expr("slice(late, 1, int(greatest(0, first - sent + size(late))))"))
        .select("id", F.explode(F.concat("soon", "late")["token"]).alias("key"))
    )
    groups = materialize(candidate_groups(materialize(keys)))

    wanted = lookup(materialize(groups.join(sets.select("id", "doc", "signature"), "id")))
    texts = source.join(wanted, source["doc"].eqNullSafe(wanted["doc"])).select("id", "cluster", "signature", "text")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = list(shingle_sets(part.column(3).to_pylist(), width))
                same = pa.array([_signature(s) == x for s, x in zip(found, part.column(2).to_pylist(), strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), _list(found)], ["id", "cluster", "grams"]).filter(same)

    links = exact_links(materialize(texts.mapInArrow(grams, "id long, cluster long, grams array<long>")), percent)
    joined = materialize(connected_components(links).withColumnRenamed("node", "id"))
    smallest = joined.join(distinct, "id").groupBy("component").agg(F.min("doc").alias("least"))
    linked = joined.join(smallest, "component").join(distinct.select("id", "signature"), "id").select("signature", "least")
    known = distinct.join(linked, "signature", "left").select("signature", F.coalesce("least", "doc").alias("least")).where("least IS NOT NULL")
    return sets.select("doc", "n", "signature").join(known, "signature", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc")).alias("component_id")
    )
