"""Whitening of embeddings along their principal components, from exact arithmetic.

Embeddings become whole numbers, so their scatter matrix is exact, however the sums are
spread over tasks. Its characteristic polynomial is found modulo many primes, each by a
reduction to Hessenberg form in a task of its own, and put together by the Chinese
remainder theorem. All roots of that polynomial are real, so the signs of its shifted
coefficients count the roots above any value; halving intervals isolates the largest ones
to far more digits than a double has. Inverse iteration with such an eigenvalue then
gives the vector of its null space at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import materialize

#: Embeddings are multiplied by this and rounded down.
SCALE = 256
#: Binary digits of an eigenvalue behind the point, and decimal digits when its vector is solved for.
FRACTION, DIGITS = 96, 80
#: Sums of products below this are exact in double precision.
EXACT = 2**53
ROWS = 4096


def whole_vectors(embeddings: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id, x``: the usable embeddings as whole numbers."""
    entry = F.col(embedding)
    usable = entry.isNotNull() & (F.size(entry) > 0) & F.forall(entry, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return embeddings.where(usable).select(F.col(vec_id).alias("vec_id"), F.transform(entry, lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def matrix_of(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix of whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _row_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in Python's integers; in double precision where that is exact."""
    if len(x) * int(np.abs(x).max()) ** 2 < EXACT:
        own = x.astype(np.float64)
        return (own.T @ own).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


def scatter(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors n, their sums S, and the whole matrix of n * sum(x x') - S S'."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in _row_slices(batches):
            x = matrix_of(batch.column("x"))
            total += exact_products(np.column_stack([np.ones(len(x), np.int64), x]))
        cells = pa.array(total[np.triu_indices(width + 1)].tolist(), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), cells], names=["cell", "value"])

    rows = vectors.select("x").mapInArrow(add, "cell long, value decimal(38,0)").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    products = np.zeros((width + 1, width + 1), object)
    at = np.array([x.cell for x in rows], np.int64)
    upper = tuple(i[at] for i in np.triu_indices(width + 1))
    products[upper] = products[upper[::-1]] = np.array([int(x.value) for x in rows], object)
    n, sums = products[0, 0], products[0, 1:]
    return n, sums.tolist(), n * products[1:, 1:] - np.outer(sums, sums)


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 2^32."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 7, 61):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound_bits: float) -> list[int]:
    """Primes just below 2^31 whose product has more bits than the bound."""
    found, candidate, bits = [], 2**31 - 1, 0.0
    while bits <= bound_bits:
        if _is_prime(candidate):
            found.append(candidate)
            bits += math.log2(candidate)
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime, highest power first."""
    h, size = matrix.copy(), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    # The polynomials of the leading blocks, each from those before it; lowest power first.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        factors, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            factors[i] = int(h[i, k]) * chain % p
            chain = chain * int(h[i, i - 1]) % p
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (factors[:, None] * blocks[: k + 1] % p).sum(axis=0)) % p
    return blocks[size, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, highest power first, of a whole matrix without negative eigenvalues."""
    size, trace = len(matrix), int(matrix.trace())
    # The k-th coefficient is at most that of k equal eigenvalues among so many.
    bits = max((k * math.log2(max(trace / k, 1)) + math.log2(math.comb(size, k)) for k in range(1, size + 1)), default=0)
    primes = primes_beyond(bits + 2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column("id").to_pylist():
                found = polynomial_modulo((matrix % primes[i]).astype(np.int64), primes[i])
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([found], pa.list_(pa.int64()))], names=["id", "remainders"])

    tasks = min(len(primes), 8 * spark.sparkContext.defaultParallelism)
    coefficients, modulus = np.zeros(size + 1, object), 1
    for row in spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "id long, remainders array<long>").collect():
        prime = primes[row.id]
        step = (np.array(row.remainders, object) - coefficients) * pow(modulus, -1, prime) % prime
        coefficients, modulus = coefficients + modulus * step, modulus * prime
    return [int(c) if 2 * c < modulus else int(c - modulus) for c in coefficients]


def roots_above(coefficients: np.ndarray, value: int) -> int:
    """How many roots exceed a positive value, if all roots are real: Descartes' rule is exact then."""
    shifted = coefficients * np.array([value**k for k in range(len(coefficients) - 1, -1, -1)], object)
    for last in range(len(shifted), 1, -1):
        shifted[:last] = np.add.accumulate(shifted[:last])
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(coefficients: list[int], count: int) -> list[int]:
    """The largest positive roots, repeated ones as often as they occur, in units of 2^-FRACTION, rounded down."""
    scaled = np.array([c << FRACTION * k for k, c in enumerate(coefficients)], object)
    top = -int(scaled[1]) + 1  # the sum of all roots
    found = []
    for place in range(1, count + 1):
        low, high, alone = 0, found[-1] + 1 if found else top, False
        above_high, above_low = (roots_above(scaled, high) if found else 0), len(scaled) - 1
        while high - low > 1:
            middle = (low + high) // 2
            if alone:  # one simple root is left in between: the sign tells on which side it is
                value = 0
                for c in scaled:
                    value = value * middle + int(c)
                above = above_high + (value != 0 and (value > 0) == (above_high % 2 == 1))
            else:
                above = roots_above(scaled, middle)
            if above >= place:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            alone = low > 0 and above_low - above_high == 1
        if not low:
            break
        found.append(low)
    return found


def null_vector(matrix: np.ndarray, root: int, others: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of a root, orthogonal to the others, by inverse iteration in long decimals."""
    with localcontext() as context:
        context.prec = DIGITS + len(str(int(matrix.trace())))
        size = len(matrix)
        value = (Decimal(root) + Decimal("0.5")) / Decimal(2**FRACTION)
        rows = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        rows[np.diag_indices(size)] -= value

        def apart(vector: np.ndarray) -> np.ndarray:
            for other in others:
                vector = vector - other * (other @ vector)
            return vector / (vector @ vector).sqrt()

        start = apart(np.array([Decimal(1) + Decimal((i * 7919 + 104729 * len(others)) % 1009) / 1009 for i in range(size)], object))
        rows = np.column_stack([rows, start])
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(rows[k:, k])))
            rows[[k, pivot]] = rows[[pivot, k]]
            if not rows[k, k]:
                rows[k, k] = Decimal(10) ** -DIGITS
            rows[k + 1 :, k:] -= np.outer(rows[k + 1 :, k] / rows[k, k], rows[k, k:])
        vector = np.array([Decimal(0)] * size, object)
        for k in range(size - 1, -1, -1):
            vector[k] = (rows[k, size] - rows[k, k + 1 : size] @ vector[k + 1 :]) / rows[k, k]
        vector = apart(vector)
        return vector if vector[np.argmax(np.abs(vector))] > 0 else -vector


@dataclass
class Whitening:
    """Fitted on ``n`` distinct vectors with these sums; one column of ``components`` and one variance for each component."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> tuple[list[int], np.ndarray]:
        """The exact squared distance of ``n * x`` from the sums, and the whitened vectors."""
        most = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if x.shape[1] * most**2 < 2**63 else object
        centred = x.astype(kind) * self.n - np.array(self.sums, kind)
        return (centred * centred).sum(axis=1).tolist(), (centred / self.n).astype(np.float64) @ self.components / np.sqrt(self.variances)


def learn_whitening(fit: DataFrame, width: int, components: int) -> Whitening | None:
    """Learn from vectors ``x`` that are listed once each; None if they don't differ."""
    n, sums, matrix = scatter(fit, width)
    if not n or not matrix.trace():
        return None
    roots = largest_roots(characteristic_polynomial(fit.sparkSession, matrix), min(components, width))
    vectors: list[np.ndarray] = []
    for root in roots:
        vectors.append(null_vector(matrix, root, vectors))
    whole = int(matrix.trace()) << FRACTION
    return Whitening(n, sums, np.array(vectors).T.astype(np.float64), np.array([root / (n * n << FRACTION) for root in roots]), np.array([root / whole for root in roots]))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity, measured on all of them."""
    size = len(model.variances)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in _row_slices(batches):
            own = np.column_stack([np.ones(batch.num_rows), model.apply(matrix_of(batch.column("x")))[1]])
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    sums = np.zeros((size + 1) ** 2)
    for row in fit.select("x").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        sums[row.cell] = row.value
    means = sums.reshape(size + 1, size + 1) / model.n
    return float(np.abs(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(size)).max())


def whiten_embeddings(embeddings: DataFrame, components: int = 4, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Project embeddings on their principal components, each scaled to a variance of one.

    Entries are multiplied by 256 and rounded down. Components are learned from each
    distinct vector once, so copies have no weight. Returns one row per embedding and
    component: ``vec_id, component, n, deviation, whitened, explained, identity_error``,
    where ``deviation`` is the exact sum of (n * x - S)^2 over the dimensions and
    ``explained`` the component's share of all variance.

    Embeddings that are null or empty, or hold a null or a value that isn't finite, are
    left out, and so are those whose length isn't the most frequent one. There are only as
    many components as directions in which the vectors differ: none if all are equal.
    Rows that repeat an id are all kept. Other columns are ignored.
    """
    vectors = whole_vectors(embeddings, vec_id, embedding)
    lengths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = None
    if lengths:
        vectors = vectors.where(F.size("x") == lengths.width)
        fit = materialize(vectors.select("x").distinct(), "distinct_vectors")
        model = learn_whitening(fit, lengths.width, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    error, size = identity_error(fit, model), len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _row_slices(batches):
            deviations, whitened = model.apply(matrix_of(batch.column("x")))
            each = np.repeat(np.arange(batch.num_rows), size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)), pa.array(np.full(len(each), model.n, np.int64)),
                    pa.array(deviations, pa.decimal128(38, 0)).take(pa.array(each)), pa.array(whitened.ravel()), pa.array(np.tile(model.explained, batch.num_rows)), pa.array(np.full(len(each), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, schema)
