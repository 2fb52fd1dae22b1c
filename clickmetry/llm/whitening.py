"""Whitened embeddings: exact sums on the cluster, exact principal components, one more pass to project.

1. Each task adds up products of whole numbers exactly, in pieces small enough for
   floating-point matrix products. One row per pair of dimensions reaches the driver.
2. The characteristic polynomial of that integer matrix is found modulo many primes,
   a task for each few of them, and put together by the Chinese remainder theorem.
3. All roots are real, so the sign changes of a shifted polynomial count the roots
   above the shift. Bisection then isolates each root, repeated ones included.
4. Inverse iteration with 60 digits gives the component of each root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmetry.runtime import checkpoint_root

SCALE = 1024  # an entry c counts as the whole number floor(SCALE * c), give or take a constant, which changes nothing
LIMB = 21  # bits: 2,048 products of two such parts add up exactly in a double
ROOT_BITS = 64  # of each eigenvalue
DIGITS = 60
_LONGEST = float(1 << 62)


@dataclass(frozen=True)
class Components:
    """Unit eigenvectors as columns of ``axes``, with their eigenvalues, over ``rows`` vectors that add up to ``sums``."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def _vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of each length, as row numbers and a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = values[starts[rows][:, None] + np.arange(length)]
        usable = (np.abs(matrix) < _LONGEST / SCALE).all(axis=1)  # neither NULL, which reads as NaN, nor infinite
        yield rows[usable], matrix[usable]


def _whole(matrix: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * matrix).astype(np.int64)


def _limbs(whole: np.ndarray) -> list[np.ndarray]:
    """Parts of ``LIMB`` bits that add up to the numbers, lowest first; the last carries the sign."""
    parts = []
    while whole.size and (whole.min() < -(1 << LIMB) or whole.max() >= 1 << LIMB):
        parts.append((whole & ((1 << LIMB) - 1)).astype(np.float64))
        whole = whole >> LIMB
    return [*parts, whole.astype(np.float64)]


def _cells(total: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
    for (length, power), product in total.items():
        i, j = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), x, np.int64)) for x in (length, power)]
                                         + [pa.array(x.astype(np.int64)) for x in (i, j, product[i, j])],
                                         names=["length", "power", "i", "j", "value"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, sums and sums of products of a task's vectors, by length, pair of dimensions and power of two."""
    total: dict[tuple[int, int], np.ndarray] = {}
    blocks = 0
    for batch in batches:
        for _, matrix in _vectors(batch["vector"]):
            for block in np.array_split(matrix, range(2048, len(matrix), 2048)):
                # A last column of ones makes the sums and the count part of the products.
                parts = _limbs(np.column_stack([_whole(block), np.ones(len(block), np.int64)]))
                for a, left in enumerate(parts):
                    for b, right in enumerate(parts):
                        key = (matrix.shape[1], (a + b) * LIMB)
                        total[key] = total.get(key, 0) + (left.T @ right).astype(np.int64)
                blocks += 1
                if blocks % 200 == 0:  # more could leave the range of a long
                    yield from _cells(total)
                    total = {}
    yield from _cells(total)


def _primes(bits: int) -> list[int]:
    """Primes below 2**31, from the largest down, whose product has more than ``bits`` bits."""
    sieve = np.ones(46342, bool)
    sieve[:2] = False
    for k in range(2, 216):
        if sieve[k]:
            sieve[k * k::k] = False
    small, top, found, have = np.flatnonzero(sieve), (1 << 31) - 1, [], 0.0
    while have <= bits:
        if (top % small != 0).all():
            found.append(top)
            have += np.log2(top) - 1e-9
        top -= 2
    return found


def characteristic_polynomial(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo a prime below 2**31, constant term first, by Hessenberg reduction."""
    h, size = matrix % prime, len(matrix)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1:, k])
        if not len(pivots):
            continue
        p = k + 1 + pivots[0]
        h[[k + 1, p]] = h[[p, k + 1]]
        h[:, [k + 1, p]] = h[:, [p, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    for m in range(1, size + 1):
        polynomials[m, 1:] = polynomials[m - 1, :-1]
        polynomials[m] -= h[m - 1, m - 1] * polynomials[m - 1] % prime
        below = 1
        for i in range(m - 2, -1, -1):
            below = below * int(h[i + 1, i]) % prime
            if not below:
                break
            polynomials[m] -= int(h[i, m - 1]) * below % prime * polynomials[i] % prime
        polynomials[m] %= prime
    return polynomials[size]


def exact_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """``det(x - matrix)`` of a positive semidefinite integer matrix, constant term first."""
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    primes = _primes(size * (trace + 1).bit_length() + 2)  # no coefficient exceeds (1 + trace) ** size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prime in batch["prime"].to_pylist():
                rest = np.array([[x % prime for x in row] for row in matrix], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([prime]), pa.array([characteristic_polynomial(rest, prime)], pa.list_(pa.int64()))],
                                                 names=["prime", "coefficients"])

    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(-(-len(primes) // 8), "prime")
    product, found = 1, [0] * (size + 1)
    for prime, rests in table.mapInArrow(run, "prime long, coefficients array<long>").collect():
        inverse = pow(product, -1, prime)
        found = [x + product * ((r - x) * inverse % prime) for x, r in zip(found, rests)]
        product *= prime
    return [x - product if 2 * x > product else x for x in found]


def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots, all of them real, are larger than ``at``."""
    shifted = polynomial[::-1]
    for last in range(len(shifted), 1, -1):  # Horner's scheme, once for each coefficient of p(x + at)
        for k in range(1, last):
            shifted[k] += at * shifted[k - 1]
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], at: int) -> int:
    value = 0
    for coefficient in reversed(polynomial):
        value = value * at + coefficient
    return value


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest roots of a polynomial whose roots are real and not negative.

    Repeated ones come as often as they occur; zeros are left out.
    """
    found: list[Decimal] = []
    degree = len(polynomial) - 1
    positive = degree - next(k for k, x in enumerate(polynomial) if x)
    top = 1 - polynomial[-2]  # the roots add up to one less
    for number in range(1, min(count, positive) + 1):
        low, high, scaled, bits = 0, top, polynomial, 0
        above_low, above_high = positive, _roots_above(polynomial, top)
        while high - low > high >> ROOT_BITS:
            if high - low == 1:  # go on with the roots times a power of two
                bits += ROOT_BITS
                scaled = [x << bits * (degree - k) for k, x in enumerate(polynomial)]
                low, high = low << ROOT_BITS, high << ROOT_BITS
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = _roots_above(scaled, middle)
            else:  # a single root: the sign at the middle tells on which side it lies
                value = _value(scaled, middle)
                above = above_low if value and (value < 0) == above_low % 2 else above_high
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        top = (high >> bits) + 1
        found.append(Decimal(low + high) / 2 / (1 << bits))
    return found


def _eigenvector(matrix: np.ndarray, root: Decimal, earlier: list[np.ndarray]) -> np.ndarray:
    """Unit vector of the null space of ``matrix - root``, at right angles to the earlier ones."""
    size = len(matrix)
    left = matrix.copy()
    left[np.diag_indices(size)] -= root * (1 + Decimal(10) ** -30)  # so near the root that one solution is nearly exact
    lower = []
    for k in range(size):
        p = k + int(np.argmax(np.abs(left[k:, k])))
        left[[k, p]] = left[[p, k]]
        factors = left[k + 1:, k] / left[k, k]
        left[k + 1:, k:] -= factors[:, None] * left[k, k:]
        lower.append((p, factors))
    vector = np.array([Decimal(int(x)) for x in np.random.default_rng(len(earlier)).integers(-999, 1000, size)], object)
    for _ in range(3):
        for k, (p, factors) in enumerate(lower):
            vector[[k, p]] = vector[[p, k]]
            vector[k + 1:] -= factors * vector[k]
        for k in range(size - 1, -1, -1):
            vector[k] = (vector[k] - left[k, k + 1:] @ vector[k + 1:]) / left[k, k] if k < size - 1 else vector[k] / left[k, k]
        for other in earlier:
            vector = vector - (vector @ other) * other
        vector = vector / (vector @ vector).sqrt()
    return vector


def fit_components(embeddings: DataFrame, count: int = 8) -> Components | None:
    """The principal components of ``embeddings (vector)``; None without a vector.

    Vectors that are NULL or empty, or hold an entry that is NULL, not finite or beyond the range of a long, are
    left out, as are those whose length is not the most common one (of equally common lengths: the longest). There
    are fewer than ``count`` components if the vectors vary in fewer directions.
    """
    spark = embeddings.sparkSession
    summed = embeddings.select("vector").mapInArrow(_sums, "length long, power long, i long, j long, value long")
    cells = summed.groupBy("length", "power", "i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    sums: dict[int, dict[tuple[int, int], int]] = {}
    for length, power, i, j, value in cells:  # at most a few rows for each pair of dimensions
        by_pair = sums.setdefault(length, {})
        by_pair[i, j] = by_pair.get((i, j), 0) + (int(value) << power)
    if not sums:
        return None
    size = max(sums, key=lambda length: (sums[length][length, length], length))
    cells, rows = sums[size], sums[size][size, size]
    scatter = [[rows * cells[min(i, j), max(i, j)] - cells[i, size] * cells[j, size] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    with localcontext() as context:
        context.prec = DIGITS + len(str(trace))
        roots = largest_roots(exact_polynomial(spark, scatter), count) if trace else []
        matrix = np.array([[Decimal(x) for x in row] for row in scatter], object)
        axes: list[np.ndarray] = []
        for root in roots:
            axes.append(_eigenvector(matrix, root, axes))
        eigenvalues = np.array([float(root / rows / rows) for root in roots])
        spread = float(Decimal(trace) / rows / rows)
    return Components(rows, [cells[i, size] for i in range(size)],
                      np.array(axes, float).T.reshape(size, len(axes)), eigenvalues, spread)


def _centred(matrix: np.ndarray, model: Components) -> np.ndarray:
    """Vectors less their mean. The whole part of the mean is taken off exactly, before anything is rounded."""
    whole = np.array([s // model.rows for s in model.sums])
    rest = np.array([s % model.rows / model.rows for s in model.sums])
    return (_whole(matrix) - whole) - rest


def _deviations(matrix: np.ndarray, model: Components) -> list[int | None]:
    """Exact squared distances from the mean, times the squared number of vectors; None beyond the range of a long."""
    whole, rest = np.array([s // model.rows for s in model.sums]), np.array([s % model.rows for s in model.sums])
    apart = _whole(matrix) - whole
    size = ((np.abs(apart).astype(float) + 1) ** 2).sum(axis=1) * float(model.rows) ** 2
    safe = size < _LONGEST
    out = np.zeros(len(matrix), object)
    out[safe] = ((model.rows * apart[safe] - rest) ** 2).sum(axis=1)
    for k in np.flatnonzero(~safe):
        exact = sum((model.rows * int(a) - int(r)) ** 2 for a, r in zip(apart[k], rest))
        out[k] = exact if exact < 1 << 63 else None
    return out.tolist()


def whiten(embeddings: DataFrame, model: Components | None) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row per vector and component.

    ``embeddings`` has ``vec_id, vector``. ``whitened`` is the vector's place along the component, with mean 0 and
    variance 1 over all vectors; ``deviation`` the squared distance from the mean times ``n`` squared, NULL beyond
    the range of a long; ``explained`` the component's share of the variance; ``identity_error`` the largest entry by
    which the covariance of all whitened vectors, measured over them, differs from the identity. Vectors that the fit left out
    have no rows, repeated ones have theirs each time, and without a component, as in an empty table, there is no row.
    """
    spark = embeddings.sparkSession
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double"
    if model is None or not len(model.eigenvalues):
        return spark.createDataFrame([], f"{schema}, explained double, identity_error double")
    size, count = model.axes.shape
    axes = model.axes / np.sqrt(model.eigenvalues)

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((count + 1, count + 1))
        for batch in batches:
            for _, matrix in _vectors(batch["vector"]):
                if matrix.shape[1] == size:
                    places = np.column_stack([_centred(matrix, model) @ axes, np.ones(len(matrix))])
                    products += places.T @ places
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(products.size)), pa.array(products.ravel())], names=["cell", "value"])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _vectors(batch["vector"]):
                if matrix.shape[1] == size and len(rows):
                    places = _centred(matrix, model) @ axes
                    each = pa.array(np.repeat(np.arange(len(rows)), count))
                    yield pa.RecordBatch.from_arrays(
                        [batch["vec_id"].take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                         pa.array(np.full(places.size, model.rows)), pa.array(_deviations(matrix, model), pa.int64()).take(each), pa.array(places.ravel())],
                        names=["vec_id", "component", "n", "deviation", "whitened"])

    cells = embeddings.select("vector").mapInArrow(covariance, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    products = np.zeros((count + 1) ** 2)  # as many cells come from the cluster, whatever the input
    for cell, value in cells:
        products[cell] = value
    products = products.reshape(count + 1, count + 1) / model.rows
    means = products[count, :count]
    error = float(np.abs(products[:count, :count] - np.outer(means, means) - np.eye(count)).max())
    explained = F.element_at(F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]), F.col("component"))
    return (embeddings.select("vec_id", "vector").mapInArrow(project, schema)
            .withColumn("explained", explained).withColumn("identity_error", F.lit(error)))


def whiten_embeddings(embeddings: DataFrame, count: int = 8) -> DataFrame:
    """Fit up to ``count`` components to all of ``embeddings (vec_id, vector)`` and whiten each vector with them."""
    checkpoint_root(embeddings.sparkSession)
    return whiten(embeddings, fit_components(embeddings, count))
