"""Near-duplicate vectors by search over robust-pruned graphs.

Vectors of one label are clustered on a bounded sample, and each goes to the shard of
its nearest centre. A shard links each vector to near ones in different directions,
and is stored once, with its graph. Within a shard, and between two shards whose vectors
may be in range of each other, a greedy search walks from the medoid towards each vector,
then widens over everything in range. Shards are read again for each search and never
copied, so the space needed grows with the table only.
Links are verified in double precision, and recall is audited against all rows for a
bounded number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from snapsync.llm.tables import batch
from snapsync.operators.graph import edge_components
from snapsync.sources.tables import checkpoint_base, read_table

#: Vectors aimed at in a shard, the most that one task compares, and the most vectors that centres come from.
SHARD_SIZE, MOST_IN_TASK, SAMPLE = 2000, 20_000, 20_000
MOST_CENTRES = 4096
#: Nearest and random candidates for a vector's neighbours, neighbours kept, and how much nearer to a kept one a
#: candidate may be. Random ones keep groups of close vectors in reach.
CANDIDATES, RANDOM, DEGREE, SPREAD = 40, 8, 24, 1.2
#: Cosines of queries and points that a search holds at once.
MOST_CELLS = 1 << 20
#: The search also passes through vectors whose distance exceeds the range by this factor; closer centres are merged.
WIDER = 4.0
#: Share of a shard's vectors from which comparing with all of them takes less time than walking on.
DENSE = 0.1
#: Vectors whose links are counted exactly, and the least share of them that the search must find.
AUDITED, LEAST_RECALL = 1000, 0.95
#: Shards that a task holds while it searches between shards.
MOST_HELD = 32


def usable() -> Column:
    """Whether a row can have links."""
    return (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
            & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """Distinct usable ``embedding`` and ``label`` pairs with ``first`` (smallest id), ``copies`` and ``kind`` (label and dimension)."""
    return rows.where(usable()).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn(
        "kind", F.concat_ws("/", "label", F.size("embedding")))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1 in double precision."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def centres_of(distinct: DataFrame, least: float) -> dict[str, np.ndarray]:
    """Cluster centres by kind, from at most ``SAMPLE`` vectors, about one for every ``SHARD_SIZE`` vectors.

    A centre close to another is left out: most of its vectors would have links in both shards.
    """
    total = distinct.count()
    share = min(1.0, SAMPLE / max(1, total))
    sample = distinct.where(F.pmod(F.xxhash64("first"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * SAMPLE)
    by_kind: dict[str, list] = {}
    for row in sorted(sample.select("first", "kind", "embedding").collect()):
        by_kind.setdefault(row.kind, []).append(row.embedding)
    centres = {}
    for kind, vectors in by_kind.items():
        points = unit(np.array(vectors))
        count = min(MOST_CENTRES * len(points) // (2 * SAMPLE) + 1, math.ceil(len(points) / share / SHARD_SIZE), len(points))
        middle = points[np.linspace(0, len(points) - 1, count).astype(int)]
        for _ in range(5):
            nearest = np.argmax(points @ middle.T, axis=1)
            sums = np.zeros_like(middle)
            np.add.at(sums, nearest, points)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            middle = np.where(length > 0, sums / np.maximum(length, 1e-300), middle)
        apart: list[int] = []
        for k, centre in enumerate(middle):
            if not apart or (middle[apart] @ centre).max() < 1 - WIDER * (1 - least):
                apart.append(k)
        centres[kind] = middle[apart]
    return centres


def in_reach(points: np.ndarray, home: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    """Which points of the shard around ``home`` may be in range of a vector whose nearest centre is ``other``.

    A vector in range lies at most sqrt(2 - 2 least) away, so it can't be on the other
    side of the plane between two centres if the point is farther from that plane.
    """
    return points @ (home - other) <= math.sqrt(max(0.0, 2 - 2 * least)) * np.linalg.norm(home - other) + 1e-9


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def with_centres(distinct: DataFrame, centres: dict[str, np.ndarray]) -> DataFrame:
    """Add ``centre``, the number of each vector's nearest centre, and the number of the shard's ``parts`` and its own ``part``.

    Shards of more than ``MOST_IN_TASK`` vectors are dealt out in parts.
    """
    shipped = distinct.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kinds, nearest = b["kind"].dictionary_encode(), np.zeros(len(b), np.int32)
            for k, kind in enumerate(kinds.dictionary.to_pylist()):
                if len(middle := shipped.value.get(kind, ())) > 1:
                    own = np.flatnonzero(kinds.indices.to_numpy() == k)
                    nearest[own] = np.argmax(unit(matrix(b["embedding"].take(pa.array(own)))) @ middle.T, axis=1)
            yield b.append_column("centre", pa.array(nearest))

    vectors = distinct.select("first", "copies", "kind", "embedding")
    placed = vectors.mapInArrow(run, T.StructType([*vectors.schema, T.StructField("centre", T.IntegerType())]))
    large = placed.groupBy("kind", "centre").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > MOST_IN_TASK)
    parts = F.coalesce(F.ceil(F.col("size") / MOST_IN_TASK), F.lit(1)).cast("int")
    return placed.join(F.broadcast(large), ["kind", "centre"], "left").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("first"), "parts").cast("int")).drop("size")


def prune(points: np.ndarray) -> list[np.ndarray]:
    """Near neighbours in different directions: a candidate is dropped if a kept neighbour is much nearer to it."""
    out, most, random = [], min(CANDIDATES, len(points) - 1), np.random.default_rng(0)
    for k in range(0, len(points), 64):
        near = points[k:k + 64] @ points.T
        rows = np.arange(len(near))
        near[rows, rows + k] = -np.inf
        chosen = np.argpartition(-near, most - 1, axis=1)[:, :most]
        chosen = np.concatenate([chosen, random.integers(0, len(points), (len(near), RANDOM))], axis=1)
        away = 1 - np.take_along_axis(near, chosen, axis=1)
        order = np.argsort(away, axis=1, kind="stable")
        chosen, away = np.take_along_axis(chosen, order, 1), np.take_along_axis(away, order, 1)
        between = 1 - np.einsum("ncd,nkd->nck", points[chosen], points[chosen])
        open_, kept = np.ones_like(away, bool), np.zeros_like(away, bool)
        for c in range(chosen.shape[1]):
            take = open_[:, c] & (kept.sum(axis=1) < DEGREE)
            kept[:, c] = take
            open_ &= ~(take[:, None] & (SPREAD * between[:, c] <= away))
        out += [c[m] for c, m in zip(chosen, kept)]
    return out


SHARD = pa.schema([("kind", pa.string()), ("centre", pa.int32()), ("part", pa.int32()), ("alone", pa.bool_()), (
    "reach", pa.list_(pa.int32())), *((name, pa.binary()) for name in ("ids", "copies", "vectors", "degrees", "near"))])
SHARD_COLUMNS = ("kind string, centre int, part int, alone boolean, reach array<int>, ids binary, copies binary, vectors binary, "
                 "degrees binary, near binary")


def builder(shipped, least: float) -> Callable[[pa.Table], pa.Table]:
    """A function that puts the vectors of one shard, or of a part of it, into one row with their graph.

    ``reach`` names the centres whose vectors may be in range of one of its own; ``alone`` marks shards without such others.
    """
    def build(table: pa.Table) -> pa.Table:
        kind, centre, part, parts = (table[c][0].as_py() for c in ("kind", "centre", "part", "parts"))
        vectors = matrix(table["embedding"])
        points, middle = unit(vectors), shipped.value.get(kind, ())
        near = prune(points) if len(points) > 1 else [np.zeros(0, int)]
        reach = [c for c in range(len(middle)) if c == centre or in_reach(points, middle[centre], middle[c], least).any()] or [0]
        arrays = {"ids": table["first"].to_numpy(), "copies": table["copies"].to_numpy(), "vectors": vectors,
                  "degrees": np.array([len(n) for n in near], np.int32), "near": np.concatenate(near).astype(np.int32)}
        return pa.Table.from_batches([batch(SHARD, kind=[kind], centre=[centre], part=[part], alone=[len(reach) == parts == 1],
                                            reach=[reach], **{k: [v.tobytes()] for k, v in arrays.items()})])
    return build


def search(points: np.ndarray, edges: tuple[np.ndarray, np.ndarray], asked: np.ndarray, least: float,
           width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query (a place in ``asked``) and a point whose cosine is ``least`` or more, for unit vectors.

    Every query keeps the ``width`` nearest points met so far and looks at the
    neighbours of those; then it follows all points in the wider range. Where that
    leads to many of the points, the queries are compared with all.
    """
    starts, targets = edges
    medoid = int(np.argmax(points @ points.mean(axis=0)))
    met = np.zeros((len(asked), len(points)), bool)
    near = np.full((len(asked), len(points)), -np.inf, np.float64)
    wide = 1 - WIDER * (1 - least)
    query, point = np.arange(len(asked)), np.full(len(asked), medoid)
    looked = np.zeros_like(met)
    while len(query):
        if width >= len(points) or met.sum() + len(query) > DENSE * met.size:
            return np.nonzero(asked @ points.T >= least)
        near[query, point] = np.einsum("nd,nd->n", asked[query], points[point])
        met[query, point] = True
        bound = np.partition(near, -min(width, near.shape[1]), axis=1)[:, -min(width, near.shape[1])]
        front = met & ~looked & ((near >= bound[:, None]) | (near >= wide))
        looked |= front
        query, point = np.nonzero(front)
        count = starts[point + 1] - starts[point]
        ends = np.cumsum(count)
        at = np.repeat(starts[point] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
        new = np.zeros_like(met)
        new[np.repeat(query, count), targets[at]] = True
        query, point = np.nonzero(new & ~met)
    return np.nonzero(near >= least)


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` points, the smallest point reachable over the pairs ``a``, ``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def adjacency(degrees: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A graph's edges in both directions: where each point's begin, and the points they lead to."""
    n, a = len(degrees), np.repeat(np.arange(len(degrees)), degrees)
    edges = np.unique(np.concatenate([a * n + near, near.astype(np.int64) * n + a]))
    return np.searchsorted(edges // n, np.arange(n + 1)), edges % n


LINKS = pa.schema([("first", pa.int64()), ("linked", pa.int64()), ("root", pa.int64())])


def finder(shipped, kind_of_number: str, least: float, width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that finds links within shards or, where rows hold a second one as ``other_...``, between two shards.

    It gives the copies linked to each vector, and one link to the first vector of its local group.
    """
    def find(row: dict) -> pa.RecordBatch:
        between = "other_ids" in row
        held = "other_" if between else ""
        ids, copies = (np.frombuffer(row[c], np.int64) for c in ("ids", "copies"))
        asked = unit(np.frombuffer(row["vectors"], kind_of_number).reshape(len(ids), -1))
        points, places, start = asked, np.arange(len(ids)), 0
        if between:
            points = unit(np.frombuffer(row["other_vectors"], kind_of_number).reshape(-1, asked.shape[1]))
            middle, start = shipped.value[row["kind"]], len(ids)
            places = np.flatnonzero(in_reach(asked, middle[row["centre"]], middle[row["other_centre"]], least))
            ids, copies = (np.append(own, np.frombuffer(row[f"other_{c}"], np.int64)) for c, own in (("ids", ids), ("copies", copies)))
        edges = adjacency(*(np.frombuffer(row[held + c], np.int32) for c in ("degrees", "near")))
        links, root, step = np.zeros(len(ids), np.int64), np.arange(len(ids)), max(1, MOST_CELLS // len(points))
        for k in range(0, len(places), step):
            a, b = search(points, edges, asked[places[k:k + step]], least, width)
            a, b = places[k:k + step][a], b + start
            a, b = a[a != b], b[a != b]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            if between:
                links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
            if len(a):
                root = smallest_reachable(np.append(a, np.arange(len(ids))), np.append(b, root), len(ids))
        known = links > 0
        return batch(LINKS, first=ids[known], linked=links[known], root=ids[root[known]])

    return lambda batches: (find(row) for b in batches for k in range(len(b)) for row in b.slice(k, 1).to_pylist())


def pairs_in_reach(shards: DataFrame) -> DataFrame:
    """Each two shards, or parts of one, that may hold vectors in range of each other.

    The shards are read again for each other one, and pass from there to the search without being stored.
    """
    spark = shards.sparkSession
    some = shards.where("not alone")
    tasks = max(math.ceil(some.count() / MOST_HELD), math.ceil(math.sqrt(4 * spark.sparkContext.defaultParallelism)))
    some = some.drop("alone").coalesce(tasks)
    other = some.select(*(F.col(c).alias(f"other_{c}") for c in some.columns))
    later = F.struct("centre", "part") < F.struct(F.col("other_centre").alias("centre"), F.col("other_part").alias("part"))
    mutual = F.array_contains("reach", F.col("other_centre")) & F.array_contains("other_reach", F.col("centre"))
    return some.join(other.hint("shuffle_replicate_nl"), (F.col("kind") == F.col("other_kind")) & later & mutual).drop(
        "reach", "other_reach", "degrees", "near")


def recall(distinct: DataFrame, linked: DataFrame, least: float) -> float:
    """The share of a bounded sample's links that the search found, by comparing the sample with all rows."""
    sample = distinct.orderBy(F.xxhash64("first"), "first").limit(AUDITED).collect()
    by_kind: dict[str, list] = {}
    for row in sample:
        by_kind.setdefault(row.kind, []).append(row)
    shipped = distinct.sparkSession.sparkContext.broadcast(
        {k: ([r.first for r in rs], unit(np.array([r.embedding for r in rs]))) for k, rs in by_kind.items()})
    schema = pa.schema([("first", pa.int64()), ("exact", pa.int64())])

    def run(batches):
        for b in batches:
            kinds = np.array(b["kind"].to_pylist())
            for kind, (ids, asked) in shipped.value.items():
                if (own := np.flatnonzero(kinds == kind)).size:
                    rows = b.take(pa.array(own))
                    near = asked @ unit(matrix(rows["embedding"])).T >= least
                    near &= np.array(ids)[:, None] != rows["first"].to_numpy()
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ rows["copies"].to_numpy())], schema=schema)

    exact = distinct.select("first", "copies", "kind", "embedding").mapInArrow(run, "first long, exact long")
    exact = exact.groupBy("first").agg(F.sum("exact").alias("exact"))
    sums = exact.join(linked, "first", "left").agg(F.sum("linked"), F.sum("exact")).first()
    return (sums[0] or 0) / sums[1] if sums[1] else 1.0


def near_duplicate_vectors(rows: DataFrame, least: float = 0.98, width: int = 32) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their labels are equal and not null and their cosine is
    ``least`` or more. Vectors that are null, zero, or hold null or non-finite
    numbers have no links. ``component_id`` is the smallest ``vec_id`` reachable,
    and ``kept`` marks the vector that bears it. Copies count as links of each
    other, and are compared with others once. If the audit finds too few links,
    the search is repeated with twice the ``width``, up to comparing all vectors of a
    shard; if links are missing even then, it raises an error. Other columns are left
    out; an empty table gives an empty result.
    """
    checkpoint_base(rows.sparkSession)
    number = "float" if rows.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    rows = rows.select("vec_id", F.col("embedding").cast(f"array<{number}>"), "label")
    distinct = distinct_vectors(rows).checkpoint()
    centres = centres_of(distinct, least)
    shipped = rows.sparkSession.sparkContext.broadcast(centres)
    shards = with_centres(distinct, centres).groupBy("kind", "centre", "part").applyInArrow(
        builder(shipped, least), SHARD_COLUMNS).checkpoint()
    pairs = pairs_in_reach(shards)
    while True:
        find = finder(shipped, {"float": "f4", "double": "f8"}[number], least, width)
        found = shards.drop("reach", "alone").mapInArrow(find, "first long, linked long, root long").union(
            pairs.mapInArrow(find, "first long, linked long, root long")).checkpoint()
        linked = found.groupBy("first").agg(F.sum("linked").alias("linked"))
        if (share := recall(distinct, linked, least)) >= LEAST_RECALL:
            break
        if width > 4 * MOST_IN_TASK:
            raise RuntimeError(f"the search found only {share:.1%} of the audited links")
        width *= 2
    groups = edge_components(found.where("root <> first").select(F.col("first").alias("a"), F.col("root").alias("b")))
    # Rows find their vector by two 64-bit digests, so that vectors needn't be sent again.
    digests = [F.xxhash64("embedding").alias("digest"), F.xxhash64(F.lit(1), "embedding").alias("digest_2")]
    known = distinct.select("first", "copies", "label", *digests).join(linked, "first", "left").join(
        groups.withColumnRenamed("node", "first"), "first", "left").select(
        "label", "digest", "digest_2", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    asked = rows.select("vec_id", F.when(usable(), F.col("label")).alias("label"), *digests)
    return asked.join(known, ["label", "digest", "digest_2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of all embeddings with equal labels and a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
