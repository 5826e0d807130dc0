"""Near-duplicate embeddings through a pruned neighbour graph, built and searched in shards.

Only rows with equal labels are compared. Vectors first get cells: for each of some dozens of
tables, which of a few sets of random directions they lie closest to. Linked vectors share at
least one cell but for one pair in a million, whatever the data, and others hardly ever do. Rows
that cells join, directly or through others, form a neighbourhood, which holds all partners of
its rows. Neighbourhoods are dealt whole into shards of bounded size, so the work grows with the
rows and not with their pairs. Only one that is itself too large, such as one great group of
copies, is dealt into slices, and every slice of hosts meets every slice of members, so a task
never holds more than two slices.

1. Cells and neighbourhoods, as above: they decide who meets, never what is linked.
2. Build: each slice links its vectors to near and far others, without those that an
   already linked one leads to.
3. Search: every vector walks from the slice's medoid, and from where it stands itself,
   to its nearest vectors, then spreads over all within the wanted similarity, along the
   graph's links in both directions.
4. Audit: a sample of each task's hosts is compared with every member. A search that misses
   more than a tenth of their nearest members, or any link of theirs, is widened, at last to
   all members.
5. Verify: a link counts by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintager.llm.components import component_roots
from vintager.llm.storage import stored
from vintager.llm.vectors import matrix, usable_vectors

# Rows handled together in array operations.
CHUNK = 512
SHARD = ["label", "centre"]


def robust_graph(vectors: np.ndarray, degree: int = 24, near: int = 40, far: int = 12, slack: float = 1.2) -> np.ndarray:
    """Out-neighbours of each vector, -1 where it has fewer than ``degree`` and one more.

    Candidates are the ``near`` most similar vectors and ``far`` random ones, which keep the
    graph passable. From the nearest on, a candidate is linked unless it lies closer, by
    ``slack``, to one linked before than to the vector itself. One more link leads to the first
    copy of the vector, which keeps groups of copies together.
    """
    n, rng = len(vectors), np.random.default_rng(7)
    graph, near = np.full((n, degree + 1), -1), min(near, n - 1)
    for at in range(0, n, CHUNK):
        own = vectors[at : at + CHUNK]
        alike = own @ vectors.T
        alike[np.arange(len(own)), np.arange(at, at + len(own))] = -np.inf
        copies = alike >= 1 - 1e-9
        graph[at : at + CHUNK, degree] = np.where(copies.any(axis=1), copies.argmax(axis=1), -1)
        found = np.argpartition(-alike, near - 1, axis=1)[:, :near] if near else np.empty((len(own), 0), int)
        found = np.concatenate([found, rng.integers(0, n, (len(own), far))], axis=1)
        order = np.argsort(-np.take_along_axis(alike, found, axis=1), axis=1, kind="stable")
        found = np.take_along_axis(found, order, axis=1)
        gap = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(alike, found, axis=1), 0))
        points = vectors[found]
        between = np.sqrt(np.maximum(2 - 2 * points @ points.transpose(0, 2, 1), 0))
        free, row = np.isfinite(gap), np.arange(len(own))
        for k in range(degree):
            first = free.argmax(axis=1)
            some = free[row, first]
            graph[at + row[some], k] = found[row, first][some]
            free &= slack * between[row, first] > gap
            free[row, first] = False
            free &= found != found[row, first][:, None]
    return graph


def greedy_walk(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, start: int, beam: int) -> np.ndarray:
    """For each query, the ``beam`` most similar vectors met on a walk from ``start``; -1 for none."""
    row = np.arange(len(queries))[:, None]
    held = np.full((len(queries), beam), -1)
    alike, done = np.full(held.shape, -np.inf), np.ones(held.shape, dtype=bool)
    held[:, 0], alike[:, 0], done[:, 0] = start, queries @ vectors[start], False
    while not done.all():
        at = np.where(done, -np.inf, alike).argmax(axis=1)[:, None]
        moving = ~done[row, at]
        done[row, at] = True
        new = np.where(moving, graph[held[row, at][:, 0]], -1)
        new[(new[:, :, None] == held[:, None, :]).any(axis=2)] = -1
        close = np.where(new >= 0, np.einsum("qnd,qd->qn", vectors[new], queries), -np.inf)
        held, alike = np.concatenate([held, new], axis=1), np.concatenate([alike, close], axis=1)
        done = np.concatenate([done, new < 0], axis=1)
        best = np.argpartition(-alike, beam - 1, axis=1)[:, :beam]
        held, alike, done = held[row, best], alike[row, best], done[row, best]
    return held


def both_ways(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All that each vector links to or is linked from, in one array, and where each vector's part starts."""
    start, slot = np.nonzero(graph >= 0)
    end = graph[start, slot]
    own, other = np.concatenate([start, end]), np.concatenate([end, start])
    bounds = np.cumsum(np.bincount(own, minlength=len(graph)))
    return other[np.argsort(own, kind="stable")], np.concatenate([[0], bounds])


def spread(
    query: np.ndarray, seeds: np.ndarray, vectors: np.ndarray, ends: np.ndarray, bounds: np.ndarray, least: float
) -> np.ndarray:
    """All vectors of at least that similarity that are reached from the seeds through such vectors."""
    seen = np.zeros(len(vectors), dtype=bool)
    found, front = [], np.unique(seeds)
    while len(front):
        seen[front] = True
        front = front[vectors[front] @ query >= least]
        found.append(front)
        n = bounds[front + 1] - bounds[front]
        reached = np.zeros(len(vectors), dtype=bool)
        reached[ends[np.arange(n.sum()) + np.repeat(bounds[front] - np.cumsum(n) + n, n)]] = True
        front = np.flatnonzero(reached & ~seen)
    return np.sort(np.concatenate(found)) if found else np.empty(0, dtype=np.int64)


def linked(
    hosts: np.ndarray, own: np.ndarray, vectors: np.ndarray, graph: np.ndarray, least: float, audit: int = 256
) -> list[np.ndarray]:
    """For each host the members it links to, itself left out. ``own`` is its place among them, or -1.

    One host in eight, ``audit`` at most, is also compared with every member. Those whose nearest
    member belongs to a group met before say nothing new and are passed over, so a large group of
    copies does not hide what a search misses elsewhere. If even the wide search falls short on the
    others, all hosts are compared with every member.
    """

    def verified(i: int, places: np.ndarray) -> np.ndarray:
        places = places[places != own[i]]
        return places[(vectors[places] * hosts[i]).sum(axis=1) >= least]

    def compared(part: np.ndarray) -> np.ndarray:
        alike = hosts[part] @ vectors.T
        inside = np.flatnonzero(own[part] >= 0)
        alike[inside, own[part][inside]] = -np.inf
        return alike

    seen, judged = np.zeros(len(vectors), dtype=bool), {}
    sample = np.random.default_rng(7).permutation(len(hosts))[: min(audit, -(-len(hosts) // 8))]
    for i, alike in zip(sample.tolist(), compared(sample), strict=True):
        if not seen[best := int(alike.argmax())]:
            judged[i] = (alike[best], len(places := verified(i, np.flatnonzero(alike >= least - 1e-6))))
            seen[best] = seen[places] = True
    medoid, (ends, bounds) = int((vectors @ vectors.mean(axis=0)).argmax()), both_ways(graph)
    for beam in (12, 48):
        found, nearest = [], np.full(len(hosts), -np.inf)
        for at in range(0, len(hosts), CHUNK):
            part = slice(at, at + CHUNK)
            met = greedy_walk(hosts[part], vectors, graph, medoid, beam)
            met = np.concatenate([met, np.where(own[part, None] >= 0, graph[own[part]], -1)], axis=1)
            alike = np.einsum("qnd,qd->qn", vectors[met], hosts[part])
            alike[(met < 0) | (met == own[part, None])] = -np.inf
            nearest[part] = alike.max(axis=1)
            for i, (places, near) in enumerate(zip(met, alike >= least - 0.01, strict=True), at):
                reached = spread(hosts[i], places[near], vectors, ends, bounds, least - 0.01) if near.any() else places[:0]
                found.append(verified(i, reached))
        hits = sum(nearest[i] >= best - 1e-9 for i, (best, _) in judged.items())
        if hits >= 0.9 * len(judged) and all(len(found[i]) == n for i, (_, n) in judged.items()):
            return found
    every = (np.arange(at, min(at + CHUNK, len(hosts))) for at in range(0, len(hosts), CHUNK))
    return [
        verified(i, np.flatnonzero(alike >= least - 1e-6))
        for part in every for i, alike in zip(part.tolist(), compared(part), strict=True)
    ]


def _local_roots(own: np.ndarray, found: list[np.ndarray], size: int) -> np.ndarray:
    """One place for each group that the hosts' links join, by place: the slice's members, then the hosts."""
    place = np.where(own >= 0, own, size + np.arange(len(own)))
    root = np.arange(size + len(own))
    for i, places in enumerate(found):
        if len(places):
            roots = np.unique(root[np.append(places, place[i])])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    root[size:] = root[place]
    return root


def _directions(size: int, sets: int) -> np.ndarray:
    """Random directions for vectors of that size, side by side in ``sets`` sets of up to 64."""
    return np.random.default_rng(7).normal(size=(size, sets * min(size, 64))).astype(np.float32)


def _closest(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """For each vector and set, the number of the direction, or of its opposite, that it lies closest to."""
    along = (vectors.astype(np.float32) @ directions).reshape(len(vectors), -1, min(len(directions), 64))
    best = np.abs(along).argmax(axis=2)
    return 2 * best + (np.take_along_axis(along, best[:, :, None], axis=2)[:, :, 0] > 0)


def cell_plan(size: int, rows: int, least: float, missed: float = 1e-6) -> tuple[int, int]:
    """How many tables of cells are needed, and how many sets of directions make a cell.

    Cells are so many that unrelated rows hardly share one. Tables are so many that a pair of just
    the wanted similarity misses all of them with the probability ``missed``.
    """
    sets = int(np.ceil((np.log2(rows) + 8) / np.log2(2 * min(size, 64))))
    one, other = np.random.default_rng(5).normal(size=(2, 2000, size))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (other * one).sum(axis=1)[:, None] * one
    other = least * one + np.sqrt(1 - least**2) * other / np.linalg.norm(other, axis=1)[:, None]
    directions = _directions(size, 16)
    shared = (_closest(one, directions) == _closest(other, directions)).mean() ** sets
    return int(np.ceil(np.log(missed) / np.log1p(-shared))), sets


def neighbourhoods(vectors: DataFrame, least: float) -> DataFrame:
    """``(node, root)`` for the rows that share a cell with others: the smallest id of their neighbourhood, if not their own."""
    rows = vectors.groupBy("label").agg(F.count("id").alias("n"), F.max(F.size("v")).alias("size")).agg(F.max("n"), F.max("size")).first()
    tables, sets = cell_plan(rows[1] or 2, rows[0] or 1, least)

    @F.pandas_udf("array<long>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        directions = None
        for batch in batches:
            if len(batch):
                points = matrix(batch)
                width = min(points.shape[1], 64)
                directions = _directions(points.shape[1], tables * sets) if directions is None else directions
                found = np.concatenate([_closest(points[at : at + CHUNK], directions) for at in range(0, len(points), CHUNK)])
                batch = pd.Series(list(found.reshape(len(points), tables, sets) @ (2 * width) ** np.arange(sets)), index=batch.index)
            yield batch

    placed = vectors.select("id", "label", F.posexplode(cells("v")).alias("table", "cell"))
    placed = placed.select("id", F.xxhash64("label", "table", "cell").alias("cell"))
    first = F.min("id").over(Window.partitionBy("cell"))
    return component_roots(placed.withColumn("first", first).filter("id <> first").select("id", "first"))


def near_duplicate_vectors(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least: float = 0.98,
    shard: int = 4096,
) -> DataFrame:
    """Links and groups of rows with equal labels whose vectors have a cosine of at least ``least``.

    Returns, for every row, ``key``, ``n_links`` (others linked directly), ``component_id`` (the
    smallest key reachable, itself included) and ``kept`` (whether the row is that one). Rows
    with a null label, and vectors that are null, zero or hold null or non-finite parts, link with
    nothing. An empty table gives no rows; other columns are ignored. Keys are whole numbers, each of one row.
    """
    def scaled(square: Column) -> Column:
        return F.transform("v", lambda x: x / F.sqrt(square))

    unit = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x, scaled)
    vectors = usable_vectors(
        rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
        .filter("label is not null"), "v",
    ).withColumn("v", unit)
    vectors = stored(vectors, "unit_vectors")
    roots = neighbourhoods(vectors, least)
    # Neighbourhoods and labels of more rows than a shard holds are few.
    large = roots.groupBy("root").agg(F.count("node").alias("others")).filter(F.col("others") >= shard)
    labels = vectors.groupBy("label").agg(F.ceil(F.count("id") / shard).alias("shards")).filter("shards > 1")
    placed = (
        vectors.join(roots, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "id"))
        .join(F.broadcast(large), "root", "left").join(F.broadcast(labels), "label", "left")
    )
    place = F.xxhash64("root")
    dealt = F.when(F.col("others").isNotNull(), place).otherwise(F.pmod(place, F.coalesce("shards", F.lit(1))))
    placed = stored(placed.select("id", "label", "v", dealt.alias("centre")), "placed")
    sizes = placed.groupBy(*SHARD).agg(F.ceil(F.count("id") / (2 * shard)).cast("int").alias("slices"))
    sliced = placed.join(sizes.filter("slices > 1").hint("broadcast"), SHARD, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    sliced = sliced.withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))

    def build(own: pd.DataFrame) -> pd.DataFrame:
        ids, graph = own["id"].to_numpy(), robust_graph(matrix(own["v"]))
        return own.assign(near=[ids[g[g >= 0]] for g in graph])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sliced.schema)
    members = stored(sliced.groupBy(*SHARD, "slice").applyInPandas(build, f"{fields}, near array<long>"), "members")

    def search(own: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(hosts):
            return pd.DataFrame({"id": [], "n": [], "root": []})
        place = pd.Series(np.arange(len(own)), index=own["id"])
        place = place[~place.index.duplicated()]
        near = [p[p >= 0] for p in (place.reindex(ids).fillna(-1).to_numpy(dtype=np.int64) for ids in own["near"])]
        graph = np.full((len(own), max(map(len, near)) + 1), -1)
        for g, places in zip(graph, near, strict=True):
            g[: len(places)] = places
        at = place.reindex(hosts["id"]).fillna(-1).to_numpy(dtype=np.int64)
        found = linked(matrix(hosts["v"]), at, matrix(own["v"]), graph, least)
        names, n = np.concatenate([own["id"], hosts["id"]]), np.zeros(len(own) + len(hosts), dtype=np.int64)
        n[len(own) :] = [len(f) for f in found]
        # Linked members are named too: they may be hosts in another slice.
        some = np.union1d(np.concatenate(found), np.flatnonzero(n)).astype(np.int64)
        return pd.DataFrame({"id": names[some], "n": n[some], "root": names[_local_roots(at, found, len(own))[some]]})

    every = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    by = [*SHARD, "slice", "host_slice"]
    met = members.withColumn("host_slice", every).select(*by, "id", "v", "near")
    hosts = members.withColumnRenamed("slice", "host_slice").withColumn("slice", every)
    hosts = hosts.select(*(F.col(c).alias(c) for c in (*by, "id", "v")))  # columns of its own beside those of `met`
    links = stored(
        met.groupBy(*by).cogroup(hosts.groupBy(*by))
        .applyInPandas(search, "id long, n long, root long"), "vector_links",
    )
    roots = component_roots(links.select("id", "root"))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    named = counts.join(roots, F.col("id") == F.col("node"), "left").select("id", "n", F.coalesce("root", "id").alias("root"))
    return (
        rows.select(key).join(named, F.col(key) == F.col("id"), "left")
        .select(key, F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("root", key).alias("component_id"))
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )
