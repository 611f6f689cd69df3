"""Whitening of vectors of whole numbers by the exact spectrum of their covariance.

Spark sums the centred products in exact integers, so the scatter matrix (the covariance times
the squared number of rows) has no rounding at all. Its characteristic polynomial is taken
modulo many primes, by reduction to Hessenberg form, and put together by Chinese remainders. As
all its roots are real, Descartes' rule of signs counts those above any point exactly, which
isolates each root; a root's vectors are the null space of the shifted matrix, found by inverse
iteration in long integers.

Only sums reach the driver. Its work depends on the length of the vectors, not on their number,
and suits lengths up to a few hundred.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

#: Bits behind the leading one to which roots and null spaces are worked out.
PRECISION = 192
#: Sums cross from tasks to Spark in parts of this many bits, which it adds as plain longs.
PART_BITS, PARTS = 40, 4


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` for matrices of 64-bit integers, as Python integers without rounding."""
    most = [max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in (a, b)]
    if most[0] * most[1] * len(a) < 1 << 53:
        return (a.astype(float).T @ b.astype(float)).astype(np.int64).astype(object)
    if most[0] * most[1] < 1 << 48:
        half = len(a) // 2
        return exact_products(a[:half], b[:half]) + exact_products(a[half:], b[half:])
    if most[0] < most[1]:
        return exact_products(b, a).T
    return exact_products(a >> 20, b) * (1 << 20) + exact_products(a & ((1 << 20) - 1), b)


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix) for each length of the vectors; flawed vectors are left out."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten()
    valid = np.cumsum(np.r_[0, values.is_valid().to_numpy(zero_copy_only=False)])
    numbers, ends = pc.fill_null(values, 0).to_numpy(zero_copy_only=False), np.cumsum(lengths)
    whole = valid[ends] - valid[ends - lengths] == lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(whole & (lengths == length))
        yield rows, numbers[(ends[rows] - length)[:, None] + np.arange(length)]


def _summed(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray], length: int | None = None) -> dict[int, list[int]]:
    """Exact sums over all vectors of a list of whole-number terms, by the length of the vectors."""

    def add(batches) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in _matrices(batch.column(0)):
                if length in (None, matrix.shape[1]):
                    totals[matrix.shape[1]] = totals.get(matrix.shape[1], 0) + terms(matrix)
        for size, total in totals.items():
            parts = [[int(v) >> PART_BITS * k & ((1 << PART_BITS) - 1) for v in total] for k in range(PARTS - 1)]
            parts.append([int(v) >> PART_BITS * (PARTS - 1) for v in total])
            columns = [pa.array([size] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()), *[pa.array(p, pa.int64()) for p in parts]]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["length", "at", *[f"part{k}" for k in range(PARTS)]]
    schema = ", ".join(f"{n} {'int' if n in ('length', 'at') else 'long'}" for n in names)
    sums = vectors.mapInArrow(add, schema).groupBy("length", "at").agg(*[F.sum(n).alias(n) for n in names[2:]])
    found: dict[int, dict[int, int]] = {}
    for size, at, *parts in sums.collect():
        found.setdefault(size, {})[at] = sum(int(p) << PART_BITS * k for k, p in enumerate(parts))
    return {size: [total[at] for at in range(len(total))] for size, total in found.items()}


def _primes() -> Iterator[int]:
    """Primes below 2**31, the largest first."""
    sieve = np.ones(46342, dtype=bool)
    for k in range(2, 216):
        sieve[k * k :: k] = False
    small = np.flatnonzero(sieve)[2:]
    return (p for p in range((1 << 31) - 1, 0, -2) if (p % small).all())


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients, constant first, of ``det(x - matrix)`` for a positive semidefinite integer matrix."""
    size = len(matrix)
    # The coefficients' sizes add up to the product of (1 + root), at most this by the trace.
    bound = (1 + -(-int(np.trace(matrix)) // size)) ** size
    primes, product = [], 1
    for prime in _primes():
        if product > 2 * bound:
            break
        primes.append(prime)
        product *= prime
    p = np.array(primes, dtype=np.int64)
    rows, each = np.arange(len(p)), p[:, None]
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    for k in range(1, size - 1):
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[rows, k], h[rows, pivot] = h[rows, pivot], h[rows, k]
        h[rows, :, k], h[rows, :, pivot] = h[rows, :, pivot], h[rows, :, k]
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(h[:, k, k - 1], primes, strict=True)])
        share = h[:, k + 1 :, k - 1] * inverse[:, None] % each
        h[:, k + 1 :] = (h[:, k + 1 :] - share[:, :, None] * h[:, None, k] % p[:, None, None]) % p[:, None, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * share[:, None] % p[:, None, None]).sum(axis=2)) % each
    # The polynomial of each leading block follows from those of the smaller ones.
    blocks = np.zeros((size + 1, len(p), size + 1), dtype=np.int64)
    blocks[0, :, 0] = 1
    for k in range(1, size + 1):
        blocks[k, :, 1:] = blocks[k - 1, :, :-1]
        below = np.ones(len(p), dtype=np.int64)
        for i in range(k, 0, -1):
            blocks[k] = (blocks[k] - (h[:, i - 1, k - 1] * below % p)[:, None] * blocks[i - 1]) % each
            below = below * h[:, i - 1, i - 2] % p if i > 1 else below
    weights = [product // q * pow(product // q, -1, q) for q in primes]
    found = [sum(int(r) * w for r, w in zip(residues, weights, strict=True)) % product for residues in blocks[size].T]
    return [c - product if 2 * c > product else c for c in found]


def largest_roots(polynomial: list[int], bits: int, number: int) -> list[tuple[int, int]]:
    """(root times ``2**bits`` rounded up, multiplicity) of the largest positive roots, in falling order.

    All roots of the polynomial must be real. Roots less than ``2**-bits`` apart count as one.
    The list ends once it covers ``number`` roots.
    """
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - k) for k, c in enumerate(polynomial)]

    def above(point: int) -> int:
        """The number of roots above a point: the sign changes of the polynomial moved there."""
        moved = scaled[:]
        for k in range(degree):
            for i in range(degree - 1, k - 1, -1):
                moved[i] += point * moved[i + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:], strict=False))

    def value(point: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * point + c
        return total

    top = 1 << (-polynomial[degree - 1] << bits).bit_length()  # no root exceeds their sum
    found, covered = [], 0
    open_ = [(0, top, above(0), 0)]
    while open_ and covered < number:
        low, high, over_low, over_high = open_.pop()
        count = over_low - over_high
        if count == 1:
            while high - low > 1:
                middle = (low + high) // 2
                sign = value(middle) * (-1) ** over_high
                low, high = (low, middle) if sign >= 0 else (middle, high)
        if count and high - low == 1:
            found.append((high, count))
            covered += count
        elif count:
            middle = (low + high) // 2
            over = above(middle)
            open_ += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return found


def null_space(matrix: np.ndarray, dimension: int, bits: int) -> np.ndarray:
    """Orthonormal columns that span the null space of a symmetric, nearly singular integer matrix.

    Inverse iteration: the matrix is factored once, with ``bits`` binary places, and solved for
    start vectors, in which the null space then outweighs all else.
    """
    size = len(matrix)
    factors, order = matrix.copy(), np.arange(size)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(factors[k:, k])))
        factors[[k, pivot]], order[[k, pivot]] = factors[[pivot, k]], order[[pivot, k]]
        factors[k, k] = factors[k, k] or 1
        factors[k + 1 :, k] = (factors[k + 1 :, k] << bits) // factors[k, k]
        factors[k + 1 :, k + 1 :] -= factors[k + 1 :, k, None] * factors[k, k + 1 :] >> bits
    basis = np.linalg.qr(np.random.default_rng(size).normal(size=(size, dimension)))[0]
    for _ in range(2):
        right = np.array([[int(v * 2.0**60) << 2 * bits for v in row] for row in basis], dtype=object)[order]
        for k in range(size):
            right[k + 1 :] -= factors[k + 1 :, k, None] * right[k] >> bits
        for k in reversed(range(size)):
            right[k] = right[k] // factors[k, k]
            right[:k] -= factors[:k, k, None] * right[k]
        largest = np.abs(right).max(axis=0)
        basis = np.linalg.qr(((right << 80) // largest).astype(float) / 2.0**80)[0]
    return basis


@dataclass
class Whitening:
    """A fitted transformation; ``components`` has a column per component, of unit length."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The means, rounded to whole numbers."""
        return np.array([(2 * s + self.rows) // (2 * self.rows) for s in self.sums], dtype=np.int64)

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of a matrix."""
        rest = np.array([(s - self.rows * int(c)) / self.rows for s, c in zip(self.sums, self.centre, strict=True)])
        return (matrix - self.centre - rest) @ (self.components / np.sqrt(self.variances))


def fit_whitening(vectors: DataFrame, number: int, vector_col: str = "vector") -> Whitening | None:
    """Fit the ``number`` strongest principal components of all vectors of whole numbers.

    Components come by falling variance; those without variance are left out, so there may be
    fewer. Vectors that are NULL or hold a NULL take no part, and neither do those of another
    length than most (of equally frequent lengths, the longest counts). Repeated rows count each
    time. Without any vector there is no fit.
    """
    column = vectors.select(F.col(f"`{vector_col}`").cast("array<bigint>"))
    split = 1 << 32  # keeps the sums of a batch within 64 bits
    sums = _summed(column, lambda m: np.r_[len(m), (m // split).sum(axis=0).astype(object) * split + (m % split).sum(axis=0)].astype(object))
    if not sums:
        return None
    size = max(sums, key=lambda s: (sums[s][0], s))
    fit = Whitening(sums[size][0], sums[size][1:], np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    centre, upper = fit.centre, np.triu_indices(size)
    products = _summed(column, lambda m: exact_products(m - centre, m - centre)[upper], size)[size]
    scatter = np.zeros((size, size), dtype=object)
    scatter[upper] = products
    scatter = np.triu(scatter) + np.triu(scatter, 1).T
    rest = np.array([s - fit.rows * int(c) for s, c in zip(fit.sums, centre, strict=True)], dtype=object)
    scatter = fit.rows * scatter - np.outer(rest, rest)
    trace = int(np.trace(scatter))
    if not trace:
        return fit
    bits = max(PRECISION - trace.bit_length(), 0)
    bases, roots = [], []
    for root, count in largest_roots(characteristic_polynomial(scatter), bits, min(number, size)):
        shifted = scatter * (1 << bits)
        shifted[np.diag_indices(size)] -= root
        bases.append(null_space(shifted, count, PRECISION))
        roots += [root] * count
    found = np.hstack(bases)[:, :number]
    signs = np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    variances = np.array([r / (fit.rows**2 << bits) for r in roots[:number]])
    return Whitening(fit.rows, fit.sums, found * signs, variances, np.array([r / (trace << bits) for r in roots[:number]]))


def identity_error(vectors: DataFrame, fit: Whitening, vector_col: str = "vector") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = len(fit.variances)

    def add(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, matrix in _matrices(batch.column(0)):
                if matrix.shape[1] == len(fit.sums):
                    white = fit.project(matrix)
                    total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], names=["at", "total"])

    sums = vectors.select(F.col(f"`{vector_col}`").cast("array<bigint>")).mapInArrow(add, "at int, total double").groupBy("at").agg(F.sum("total"))
    found = dict(sums.collect())
    return max((abs(total / fit.rows - (at % (size + 1) == 0)) for at, total in found.items()), default=0.0)


def whiten(vectors: DataFrame, fit: Whitening | None, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """One row for each vector and component (from 1): the id column, ``component``, ``whitened``
    and ``deviation``.

    ``deviation`` is the vector's squared distance from the mean times the squared number of fitted
    rows, an exact whole number; NULL where it exceeds a long. Vectors that the fit leaves out for
    their form have no rows; other columns are not read.
    """
    source = vectors.select(F.col(f"`{id_col}`"), F.col(f"`{vector_col}`").cast("array<bigint>").alias("__vector"))
    schema = StructType(
        [
            StructField(id_col, source.schema[0].dataType),
            StructField("component", IntegerType()),
            StructField("whitened", DoubleType()),
            StructField("deviation", LongType()),
        ]
    )
    if fit is None or not len(fit.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    size = len(fit.variances)
    rest = np.array([s - fit.rows * int(c) for s, c in zip(fit.sums, fit.centre, strict=True)], dtype=np.int64)

    def project(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _matrices(batch.column(1)):
                if matrix.shape[1] != len(fit.sums) or not len(rows):
                    continue
                # Whole numbers wrap around at 64 bits, which leaves every sum that fits them exact.
                away = fit.rows * (matrix - fit.centre) - rest
                rough = ((fit.rows * (matrix - fit.centre).astype(float) - rest) ** 2).sum(axis=1)
                deviation = pa.array((away**2).sum(axis=1), mask=rough >= 2.0**63)
                each = np.repeat(np.arange(len(rows)), size)
                columns = [
                    batch.column(0).take(pa.array(rows[each])),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                    pa.array(fit.project(matrix).ravel()),
                    deviation.take(pa.array(each)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(project, schema)
