"""Whitened embeddings: centred, turned onto their principal components, each scaled to variance one.

The components are the leading eigenvectors of the covariance, found without ever forming it.
A few columns more than wanted are multiplied by the covariance in passes over the centred
vectors, one product Xᵀ(XQ) a pass.  A Chebyshev polynomial of it, built up by a recurrence
from pass to pass, keeps the unwanted part of the spectrum small while everything above it
grows fast.  After each such filter the columns are made orthonormal again (QR) and turned
onto the best eigenvectors within their span (Rayleigh-Ritz), until the residuals
certify them to double precision.

The driver holds matrices of dimensions by components only.  Each pass returns their sums
from all tasks, added up by other tasks before they reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.session import stored

COMPONENTS = 32
# Entries are counted in steps of 1/64.
STEPS = 64
# Largest residual of an eigenvector, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
DEGREE = 10
MAX_FILTERS = 60

# Rows of a matrix that one task sums up.
_SUM_ROWS = 64
_SCHEMA = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
           "explained double, identity_error double")

Product = Callable[[np.ndarray], np.ndarray]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, steps): vectors without a missing or non-finite entry, each entry as a whole number of steps.

    Steps are rounded down and packed as four bytes each.  An entry too large for that raises.
    """
    bad = F.exists("embedding", lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            steps = np.floor(column.flatten().to_numpy(zero_copy_only=False) * STEPS)
            if len(steps) and np.abs(steps).max() >= 2 ** 31:
                raise ValueError("an embedding has an entry too large to count in steps")
            ends = np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy()))).astype(np.int32) * 4
            packed = pa.Array.from_buffers(pa.binary(), len(batch), [
                None, pa.py_buffer(ends), pa.py_buffer(steps.astype(np.int32))])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), packed], ["vec_id", "steps"])

    return (vectors.where(F.col("embedding").isNotNull() & ~bad)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .mapInArrow(pack, "vec_id long, steps binary"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("steps")
    _, offsets, data = column.buffers()
    first, last = np.frombuffer(offsets, dtype=np.int32)[[column.offset, column.offset + len(column)]]
    return np.frombuffer(data, dtype=np.int32)[first // 4:last // 4].reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of each batch of vectors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch)) for batch in batches if len(batch))
        if not np.isscalar(total):
            slots = range(0, len(total), _SUM_ROWS)
            yield pa.RecordBatch.from_pydict({"slot": pa.array(slots, pa.int32()), "kind": [total.dtype.str] * len(slots),
                                              "sums": [total[i:i + _SUM_ROWS].tobytes() for i in slots]})

    def add(parts: pa.Table) -> pa.Table:
        kind = parts.column("kind")[0].as_py()
        total = sum(np.frombuffer(p.as_py(), dtype=kind) for p in parts.column("sums"))
        return pa.table({"slot": parts.column("slot")[:1], "kind": [kind], "sums": [total.tobytes()]})

    schema = "slot int, kind string, sums binary"
    rows = vectors.mapInArrow(partial, schema).groupBy("slot").applyInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r.sums, dtype=r.kind) for r in sorted(rows)])


def _lower_end(times: Product, size: int, steps: int = 8) -> float:
    """A bound below which the spectrum hardly reaches, by a few Lanczos steps from a random vector."""
    basis = [np.random.default_rng(1).standard_normal(size)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, beside = [], []
    for _ in range(min(steps, size)):
        new = times(basis[-1][:, None])[:, 0]
        diagonal.append(float(new @ basis[-1]))
        for _ in range(2):
            new -= np.array(basis).T @ (np.array(basis) @ new)
        beside.append(float(np.linalg.norm(new)))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(new / beside[-1])
    inner = beside[:len(diagonal) - 1]
    lowest = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))[0]
    return max(0.0, float(lowest) - beside[-1])


def leading_eigenpairs(times: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``times`` multiplies columns by the matrix, which is symmetric and has no negative
    eigenvalue.  Raises if the residuals don't get below :data:`TOLERANCE`.
    """
    count = min(count, size)
    width = min(size, count + max(8, count // 2))
    low = _lower_end(times, size)
    columns = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    for _ in range(MAX_FILTERS):
        product = times(columns)
        inner = columns.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        columns, product = columns @ turn, product @ turn
        worst = np.linalg.norm(product - columns * values, axis=0)[:count].max()
        if worst <= TOLERANCE * values[0] * np.sqrt(size):
            return values[:count], columns[:, :count]
        # the recurrence of Chebyshev polynomials on the unwanted part, scaled to one at the largest eigenvalue
        high = max(values[-1], low * (1 + 1e-9), 1e-12 * values[0])
        centre, half = (high + low) / 2, (high - low) / 2
        scale = first = half / (values[0] - centre)
        before, columns = columns, (product - centre * columns) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, columns = columns, (2 * following / half * (times(columns) - centre * columns)
                                        - scale * following * before)
            scale = following
        columns = np.linalg.qr(columns)[0]
    raise ArithmeticError(f"eigenvectors not certified: a residual of {worst / values[0]:.1e} is left")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    (vec_id, component, n, deviation, whitened, explained, identity_error): ``n`` vectors were
    fitted; ``deviation`` is the sum of squares of n times a vector less the sum of all, in
    steps and exact; ``explained`` is the component's share of all variance; ``identity_error``
    is how far the covariance of the whitened vectors is from the identity at most.

    Vectors that are NULL or hold a missing or non-finite entry are left out; repeated rows
    count as often as they occur.  Components without variance can't be scaled and are left
    out, so equal vectors, or none, give no rows.  Vectors of different lengths raise.
    """
    usable = stored(usable_vectors(vectors), "vector-steps")
    n, size, least = usable.agg(F.count(F.lit(1)), F.max(F.octet_length("steps")), F.min(F.octet_length("steps"))).first()
    nothing = usable.sparkSession.createDataFrame([], _SCHEMA)
    if not size:
        return nothing
    if size != least:
        raise ValueError("the vectors have different lengths")
    size //= 4
    sums = _summed(usable, lambda x: x.sum(axis=0, dtype=np.int64)[:, None])
    mean = sums / n
    total = float(_summed(usable, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None]).sum()) / n
    if not total:
        return nothing

    def times(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)
        return _summed(usable, part).reshape(size, -1) / n

    values, axes = leading_eigenpairs(times, size, components)
    kept = int((values > 1e-12 * total).sum())
    values, axes = values[:kept], axes[:, :kept] / np.sqrt(values[:kept])

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ axes
        return white.T @ white

    error = float(np.abs(_summed(usable, spread).reshape(kept, kept) / n - np.eye(kept)).max())
    near, rest = sums // n, sums % n
    rest_squares = sum(int(r) ** 2 for r in rest)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch)
            from_near = x - near
            squares, products = (from_near ** 2).sum(axis=1), from_near @ rest
            deviation = [n * n * a - 2 * n * b + rest_squares for a, b in zip(squares.tolist(), products.tolist())]
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), pa.array(deviation, pa.decimal128(38)).take(pa.array(each)),
                pa.array(((x - mean) @ axes).ravel()), pa.array(np.tile(values / total, len(x))),
                pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, _SCHEMA)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components, each with variance one."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet")).withColumn(
        "deviation", F.col("deviation").cast("long"))
