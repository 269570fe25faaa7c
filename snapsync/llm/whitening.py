"""Whiten vectors on their leading principal components, found by a block Jacobi-Davidson method.

Vectors are rounded to whole steps and the distinct ones packed into blocks. The
covariance matrix is never built: each product with it is one pass over the blocks,
which centres the vectors and multiplies several directions at once. The method
takes the best directions of a growing subspace, and corrects each by an equation
projected against it, which a few steps of MINRES solve. Directions are locked
once what is left of their eigenvalue equation is as small as rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from snapsync.llm.encoding import offsets_of
from snapsync.llm.tables import batch, tidy
from snapsync.sources.tables import read_table, work_dir

#: Vectors in a block, directions beyond those asked for, MINRES steps for a correction.
BLOCK, SPARE, INNER = 4096, 28, 4
#: Directions that the subspace may hold before it starts anew from the best ones.
MOST_DIRECTIONS = 60
#: An equation counts as solved when its rest falls below this share of the largest eigenvalue, or falls no more.
EXACT, STALLED = 2e-15, 1e-12
#: Tasks that add up what all others found, each a table of directions.
ADDERS = 4
SUM = pa.schema([("part", pa.binary())])
OUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def padded(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a table; shorter ones end in zeros."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(bounds)
    out = np.zeros((len(lists), width), np.int64)
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(bounds[-1] - bounds[0]) - np.repeat(offsets_of(sizes)[:-1], sizes)] = (
        lists.flatten().to_numpy())
    return out


def stepped(rows: DataFrame, steps: int) -> DataFrame:
    """``vec_id`` and ``x``: usable vectors in whole steps, rounded down."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    return rows.where(usable).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda c: F.floor(c.cast("double") * steps)).alias("x"))


@dataclass
class Blocks:
    """The distinct vectors, packed, with their number, width and sum in each dimension."""

    stored: DataFrame
    n: int
    sums: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all blocks of what ``part`` makes of a block's centred vectors."""
        mean = self.mean

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = 0.0
            for b in batches:
                for block in b["block"]:
                    found = found + part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(mean)) - mean)
            if isinstance(found, np.ndarray):
                yield batch(SUM, part=[found.tobytes()])

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [sum(np.frombuffer(part.as_buffer()) for part in b["part"]) for b in batches if len(b)]
            if found:
                yield batch(SUM, part=[sum(found).tobytes()])

        parts = self.stored.select("block").mapInArrow(run, "part binary").repartition(ADDERS).mapInArrow(add, "part binary")
        return sum(np.frombuffer(row.part) for row in parts.collect())

    def product(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times each column of ``directions``."""
        return self.total(lambda x: x.T @ (x @ directions)).reshape(directions.shape) / self.n


def pack(vectors: DataFrame) -> Blocks | None:
    """Pack each distinct vector once; None if there is none."""
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    schema = pa.schema([("n", pa.int64()), ("sums", pa.list_(pa.int64())), ("block", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(0, len(b), BLOCK):
                x = padded(b["x"].slice(k, BLOCK), width)
                yield batch(schema, n=[len(x)], sums=[x.sum(axis=0)], block=[x.tobytes()])

    # Stored as files, small blocks are read many at a time, however many tasks made them.
    path = f"{work_dir(vectors.sparkSession, 'whitening')}/blocks"
    vectors.select("x").distinct().mapInArrow(tidy(run), "n long, sums array<long>, block binary").write.parquet(path)
    stored = vectors.sparkSession.read.parquet(path)
    sums = stored.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
    return Blocks(stored, stored.agg(F.sum("n")).first()[0], np.array([s for _, s in sorted(map(tuple, sums))], np.int64))


def orthonormal(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``old``."""
    for _ in range(2):
        new = new - old @ (old.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10 * max(size.max(initial=0), 1e-300)]
    return new


def corrections(product: Callable[[np.ndarray], np.ndarray], values: np.ndarray, directions: np.ndarray,
                rest: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Solve each direction's correction equation, projected against ``known``, by MINRES; all share each product."""
    project = lambda t: t - known @ (known.T @ t)
    size = np.linalg.norm(rest, axis=0)
    basis, images = [-rest / size], []
    for _ in range(INNER):
        images.append(project(product(basis[-1]) - basis[-1] * values))
        new = images[-1].copy()
        for _ in range(2):
            for b in basis:
                new -= b * (b * new).sum(axis=0)
        length = np.linalg.norm(new, axis=0)
        if (length <= 1e-13 * values.max()).all():
            break
        basis.append(new / np.maximum(length, 1e-300))
    out = np.zeros_like(rest)
    for k in range(rest.shape[1]):
        image = np.stack([i[:, k] for i in images], 1)
        weights = np.linalg.lstsq(image, -rest[:, k], rcond=1e-12)[0]
        out[:, k] = np.stack([b[:, k] for b in basis[:len(images)]], 1) @ weights
    return out


def leading(product: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit eigenvectors of a symmetric matrix known by its products."""
    start = np.random.default_rng(0).normal(size=(width, min(width, count + SPARE)))
    space = orthonormal(start, np.zeros((width, 0)))
    images, locked, last = product(space), np.zeros(count, bool), np.full(count, np.inf)
    while True:
        inner = space.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        best, found = values[:count], space @ turn[:, :count]
        rest = images @ turn[:, :count] - found * best
        size = np.linalg.norm(rest, axis=0) / max(best[0], 1e-300)
        locked = (size <= EXACT) | ((size <= STALLED) & (size > last / 2))
        last = size
        if locked.all() or space.shape[1] == width:
            return best, found
        if space.shape[1] > MOST_DIRECTIONS:
            turn = turn[:, :count + SPARE]
            space, images = space @ turn, images @ turn
        open_ = ~locked
        new = orthonormal(corrections(product, best[open_], found[:, open_], rest[:, open_], found), space)
        if not new.shape[1]:
            return best, found
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])


def whiten(rows: DataFrame, count: int = 4, steps: int = 256) -> DataFrame:
    """Coordinates of each vector on the ``count`` leading components, scaled to unit variance; one row for each.

    Entries become whole steps of 1/``steps``, rounded down. Mean and covariance are those
    of the distinct vectors, ``n`` in number. ``deviation`` is the sum over dimensions of
    the squares of ``n`` times the entry less the sum of all entries; null where that is
    too large for a long. ``explained`` is the component's share of the variance, and
    ``identity_error`` how far the covariance of all coordinates is from the identity.

    Vectors that are null or hold null or non-finite numbers are left out, and so are
    other columns. Shorter vectors count as ending in zeros. Components without variance
    give no rows, so one vector alone, or an empty table, gives an empty result.
    """
    vectors = stepped(rows, steps)
    blocks = pack(vectors)
    nothing = rows.sparkSession.createDataFrame([], OUT)
    if blocks is None:
        return nothing
    n, sums, mean = blocks.n, blocks.sums, blocks.mean
    variance = float(blocks.total(lambda x: np.array([(x ** 2).sum()]))[0]) / n
    if not variance:
        return nothing
    values, found = leading(blocks.product, len(mean), min(count, len(mean)))
    kept = values > 1e-12 * variance
    scaled, explained = found[:, kept] / np.sqrt(values[kept]), values[kept] / variance
    middle = blocks.total(lambda x: (x @ scaled).sum(axis=0)) / n
    spread = blocks.total(lambda x: (x @ scaled - middle).T @ (x @ scaled - middle)).reshape(len(middle), -1) / n
    error = float(np.abs(spread - np.eye(len(middle))).max())
    names = [f.split()[0] for f in OUT.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = padded(b["x"], len(mean))
            fits = ((x * float(n) - sums) ** 2).sum(axis=1) < 2.0 ** 63
            deviation = pa.array(((x * n - sums) ** 2).sum(axis=1), mask=~fits)
            white, k = (x - mean) @ scaled, len(explained)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                b["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(white.ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))], names)

    return vectors.mapInArrow(tidy(run), OUT)


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their four leading components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
