"""Near-duplicate embeddings, found by searching a robust-pruned graph.

Vectors that share a label are spread over overlapping shards around sampled centres. Each shard
builds its part of the graph: every vector keeps the closest candidates that no closer neighbour
already covers, so a few links lead from the medoid to any place. The adjacency lists of all
shards are united, and every vector is then searched for: a greedy walk from the shard's medoid
finds its surroundings, and from each vector within range the search goes on to neighbours until
no new one is in range. A sample of searches is audited against all vectors of the shard, and the
shard is searched again with a wider walk if a link was missed.

The search only has to connect what belongs together. Links are verified and counted afterwards, in
double precision, between all members of a component, also those that never met in a shard. This is
done in blocks of bounded size, as is the search of a shard that a dense group has made too large,
so no group has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from .blocks import materialize, read_table
from .components import connected_components

SIMILARITY = 0.98
SHARD_VECTORS = 1000  # aimed at, before overlap; shards grow once there are MOST_CENTRES
LARGE_SHARD = 8000  # searched in blocks instead
BLOCK_VECTORS = 2048
MOST_CENTRES = 4096
SHARDS_EACH = 4  # a vector joins those of its most similar centres,
OVERLAP = 0.15  # unless one is less similar than its best one by more than this
APART = 0.7  # centres are less similar to each other, or a dense group would be divided among them
DEGREE = 24
CANDIDATES = 32  # close vectors from which a vector's neighbours are chosen, and as many random ones
BEAM = 32
SPREAD = 1.2  # how much closer a neighbour must be to cover a candidate
AUDITED = 50  # one search in so many is audited


def greedy_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, entry: int, beam: int) -> np.ndarray:
    """The ``beam`` best vectors that a best-first walk from ``entry`` meets, for each query; -1 fills short rows."""
    n = len(queries)
    found, similar = np.full((n, beam), -1), np.full((n, beam), -np.inf)
    found[:, 0], similar[:, 0] = entry, queries @ vectors[entry]
    open_ = found >= 0
    active = np.arange(n)
    while len(active):
        best = np.where(open_[active], similar[active], -np.inf).argmax(1)
        near = graph[found[active, best]]
        open_[active, best] = False
        value = np.einsum("qd,qrd->qr", queries[active], vectors[near])
        value[(near[:, :, None] == found[active][:, None, :]).any(2) | (near < 0)] = -np.inf
        ids, values = np.hstack([found[active], near]), np.hstack([similar[active], value])
        states = np.hstack([open_[active], value > -np.inf])
        top = np.argpartition(-values, beam - 1, axis=1)[:, :beam]
        found[active], similar[active], open_[active] = (np.take_along_axis(x, top, 1) for x in (ids, values, states))
        active = active[open_[active].any(1)]
    return np.where(similar > -np.inf, found, -1)


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """For each node the closest candidates, without those that an already kept one covers."""
    ordered = np.sort(candidates, axis=1)
    repeated = np.hstack([np.zeros((len(nodes), 1), bool), ordered[:, 1:] == ordered[:, :-1]])
    ordered = np.where(repeated | (ordered == nodes[:, None]), -1, ordered)
    distance = np.sqrt(np.maximum(2 - 2 * np.einsum("nd,ncd->nc", vectors[nodes], vectors[ordered]), 0))
    distance[ordered < 0] = np.inf
    kept = np.full((len(nodes), degree), -1)
    rows = np.arange(len(nodes))
    for k in range(degree):
        best = distance.argmin(1)
        usable = np.isfinite(distance[rows, best])
        kept[usable, k] = ordered[rows, best][usable]
        between = np.sqrt(np.maximum(2 - 2 * np.einsum("nd,ncd->nc", vectors[ordered[rows, best]], vectors[ordered]), 0))
        distance[SPREAD * between <= distance] = np.inf
        distance[rows, best] = np.inf
    return kept


def _medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(0)).argmax())


def build_graph(vectors: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Neighbours of each vector, -1 where there are fewer than ``degree``."""
    n = len(vectors)
    rng = np.random.default_rng(13)
    close = min(CANDIDATES, n - 1) + 1
    graph = np.full((n, degree), -1)
    for start in range(0, n, 512):
        nodes = np.arange(start, min(start + 512, n))
        near = np.argpartition(-(vectors[nodes] @ vectors.T), close - 1, axis=1)[:, :close]
        graph[nodes] = robust_prune(vectors, nodes, np.hstack([near, rng.integers(0, n, (len(nodes), CANDIDATES))]), degree)
    # Every vector is reached from the medoid's side too: links back take the places that pruning left free.
    source, target = np.repeat(np.arange(n), degree), graph.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = (graph >= 0).sum(1)[target] + np.arange(len(target)) - np.searchsorted(target, target)
    free = place < degree
    graph[target[free], place[free]] = source[free]
    return graph


def merged(component: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of each vector's component once the linked ones are joined."""
    left, right = component[left], component[right]
    least = np.arange(len(component))
    while True:
        new = least.copy()
        np.minimum.at(new, left, least[right])
        np.minimum.at(new, right, least[left])
        new = new[new]
        if (new == least).all():
            return least[component]
        least = new


def range_search(vectors: np.ndarray, graph: np.ndarray, threshold: float, beam: int) -> np.ndarray:
    """For each vector the smallest one that links of at least the similarity ``threshold`` connect it with, as far as the graph leads.

    A search passes over vectors that are connected with its own already; their own searches go on from them.
    """
    n = len(vectors)
    component = np.arange(n)
    entry = _medoid(vectors)
    for start in range(0, n, 256):
        nodes = np.arange(start, min(start + 256, n))
        met = greedy_search(vectors, graph, vectors[nodes], entry, beam)
        query, near = np.repeat(np.arange(len(nodes)), beam), met.ravel()
        seen = np.zeros((len(nodes), n), bool)
        seen[np.arange(len(nodes)), nodes] = True
        # The query's own place in the graph counts as in range.
        query, near = np.append(query, np.repeat(np.arange(len(nodes)), graph.shape[1])), np.append(near, graph[nodes].ravel())
        while len(near):
            key = np.unique((query * n + near)[near >= 0])
            query, near = key // n, key % n
            new = ~seen[query, near] & (component[nodes[query]] != component[near])
            query, near = query[new], near[new]
            seen[query, near] = True
            inside = np.concatenate([np.zeros(0, bool)] + [np.einsum("pd,pd->p", vectors[nodes[query[i:i + 65536]]], vectors[near[i:i + 65536]]) >= threshold
                                                           for i in range(0, len(near), 65536)])
            query, near = query[inside], near[inside]
            component = merged(component, nodes[query], near)
            query, near = np.repeat(query, graph.shape[1]), graph[near].ravel()
    return component


def audited_search(vectors: np.ndarray, graph: np.ndarray, threshold: float) -> np.ndarray:
    """Components by wider and wider walks, until the audited searches miss nothing."""
    sample = np.arange(0, len(vectors), AUDITED)
    left, right = np.nonzero(vectors[sample] @ vectors.T >= threshold + 1e-12)
    beam = min(BEAM, len(vectors))
    while True:
        component = range_search(vectors, graph, threshold, beam)
        if (component[sample[left]] == component[right]).all() or beam == len(vectors):
            return component
        beam = min(2 * beam, len(vectors))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as unit rows."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return _unit(flat.flatten().to_numpy().reshape(len(flat), -1))


def _sharded(distinct: DataFrame) -> DataFrame:
    """Add the ``shards`` of each vector, by similarity to centres sampled from its group. Small groups are one shard each."""
    sizes = distinct.groupBy("kind").agg(F.count("*").alias("size")).filter(F.col("size") > SHARD_VECTORS)
    groups = {r.kind: r.size for r in sizes.orderBy(F.desc("size"), "kind").limit(MOST_CENTRES).toArrow().to_pandas().itertuples(index=False)}
    scale = max(SHARD_VECTORS, sum(groups.values()) / MOST_CENTRES)
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < min(1.0, 4 / scale) * (1 << 20)  # a few candidates for each centre
    drawn = distinct.filter(chosen & F.col("kind").isin(list(groups))).select("kind", "id", "embedding").orderBy("id").toArrow()
    centres = {}
    for kind, size in groups.items():
        own = drawn.filter(pc.equal(drawn.column("kind"), kind)).column("embedding")
        candidates, kept = _matrix(own) if len(own) else np.zeros((0, 1)), []
        for i, vector in enumerate(candidates):
            if len(kept) < size / scale and (not kept or (candidates[kept] @ vector).max() < APART):
                kept.append(i)
        if kept:
            centres[kind] = candidates[kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.array(batch.column("kind").to_pylist(), object)
            shards = [[f"{kind}/0"] for kind in kinds]
            for kind in set(kinds) & set(centres):
                rows = np.flatnonzero(kinds == kind)
                similar = _matrix(batch.column("embedding").take(pa.array(rows))) @ centres[kind].T
                best = np.argsort(-similar, axis=1)[:, :SHARDS_EACH]
                near = np.take_along_axis(similar, best, 1)
                for row, own, joined in zip(rows, best, near >= near[:, :1] - OVERLAP):
                    shards[row] = [f"{kind}/{number}" for number in own[joined]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.string()))], [*batch.schema.names, "shards"])

    return distinct.select("id", "kind", "embedding").mapInArrow(run, "id long, kind string, embedding array<double>, shards array<string>")


def _build_shard(rows: pa.Table) -> pa.Table:
    ids = rows.column("id").to_numpy()
    graph = build_graph(_matrix(rows.column("embedding")))
    return pa.table({"id": ids, "neighbours": pa.array([ids[near[near >= 0]] for near in graph], pa.list_(pa.int64()))})


def _search_shard(threshold: float):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, lists = rows.column("id").to_numpy(), rows.column("neighbours").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        near = lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        graph = np.full((len(ids), max(int(sizes.max()), 1)), -1)
        row = np.repeat(np.arange(len(ids)), sizes)
        graph[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.where(ids[at] == near, at, -1)  # some are in other shards only
        return pa.table({"id": ids, "lowest": ids[audited_search(_matrix(rows.column("embedding")), graph, threshold)]})
    return run


def _compare(own: pa.Table, first: int, second: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, links and smallest member of the component within two blocks of a group, or within one."""
    block, ids, copies, vectors = own.column("block").to_numpy(), own.column("id").to_numpy(), own.column("copies").to_numpy(), _matrix(own.column("embedding"))
    left, right = (np.flatnonzero(block == b) for b in (first, second))
    linked = vectors[left] @ vectors[right].T >= threshold
    if first == second:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(ids), np.int64)
    links[left] += linked @ copies[right]
    if first != second:
        links[right] += linked.T @ copies[left]
    component = ids.copy()
    while True:  # the smallest id moves along the links
        before = component.copy()
        most = np.iinfo(np.int64).max
        component[left] = np.minimum(component[left], np.where(linked, component[right], most).min(1, initial=most))
        component[right] = np.minimum(component[right], np.where(linked, component[left][:, None], most).min(0, initial=most))
        if (component == before).all():
            return ids, links, component


def links_in_groups(spark: SparkSession, vectors: DataFrame, threshold: float) -> DataFrame:
    """Links of every vector within its ``place``, and ids that connect its component, from ``place``, ``id``, ``copies`` and ``embedding``.

    A group of any size is compared in pairs of blocks; each vector travels once for every block of its group.
    """
    sizes = vectors.groupBy("place").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    blocks = vectors.join(sizes, "place").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (blocks.select("place", "id", "copies", "embedding", "block", other.alias("other"))
             .select("place", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "id", "copies", "embedding"))
    keys = ["place", "first", "second"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "links", "lowest"])

        held, key, found = [], None, []
        for batch in batches:
            own = list(zip(*(batch.column(k).to_pylist() for k in keys)))
            starts = [i for i in range(len(own)) if not i or own[i] != own[i - 1]]
            for a, b in zip(starts, [*starts[1:], len(own)]):
                if held and own[a] != key:
                    found.append(_compare(pa.Table.from_batches(held), *key[1:], threshold))
                    held = []
                key = own[a]
                held.append(batch.slice(a, b - a))
            if found:
                yield finished(found)
                found = []
        if held:
            yield finished([_compare(pa.Table.from_batches(held), *key[1:], threshold)])

    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "id long, links long, lowest long")


def _connections(spark: SparkSession, distinct: DataFrame, threshold: float) -> DataFrame:
    """Pairs of ids that connect all vectors of a component."""
    sharded = materialize(spark, _sharded(distinct).withColumn("shard", F.explode("shards")).select("shard", "id", "embedding"), "vector-shards")
    large = sharded.groupBy("shard").agg(F.count("*").alias("size")).filter(F.col("size") > LARGE_SHARD).select("shard")
    small = sharded.join(large, "shard", "left_anti")
    lists = small.groupBy("shard").applyInArrow(_build_shard, "id long, neighbours array<long>")
    union = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    found = small.join(union, "id").groupBy("shard").applyInArrow(_search_shard(threshold), "id long, lowest long")
    rest = sharded.join(large, "shard", "left_semi").select(F.col("shard").alias("place"), "id", F.lit(1).cast("long").alias("copies"), "embedding")
    return found.unionAll(links_in_groups(spark, rest, threshold).select("id", "lowest"))


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of each row of ``vec_id``, ``embedding`` and ``label``.

    Vectors are linked if their labels are equal and their cosine reaches ``threshold``. Vectors that
    are null, empty, zero or hold null or non-finite components, and those without a label or an id,
    link with nothing and are their own component. Equal vectors are searched once and counted each.
    Vectors of different lengths never link; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    keyed = rows.filter(usable).withColumn("kind", F.concat_ws(":", F.size("embedding"), "label"))
    distinct = materialize(spark, keyed.groupBy("kind", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    components = connected_components(spark, _connections(spark, distinct, threshold).select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    members = distinct.join(components, "id").select(F.col("component").alias("place"), "id", "copies", "embedding")
    links = links_in_groups(spark, members, threshold).groupBy("id").agg(F.sum("links").alias("links"))
    each = (distinct.join(links, "id", "left").join(components, "id", "left")
            .select("kind", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    linked = keyed.join(each, ["kind", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionAll(rows.filter(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.98 or more; each component keeps its smallest id."""
    return near_duplicate_vectors(spark, read_table(spark, folder, "embeddings")).withColumn("kept", F.expr("vec_id <=> component_id"))
