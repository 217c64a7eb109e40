"""Exact inner products of integer vectors using Strassen's algorithm.

The algorithm only adds, subtracts and multiplies, so with wrapping 64-bit arithmetic every result that fits in
64 bits is exact, even if intermediate values overflow.
"""

import numpy as np

LEAF_SIZE = 16
# Products that overflow 64 bits are clamped to plus or minus this value.
SATURATED_SCORE = np.iinfo(np.int64).max

_INT64_SAFE_LIMIT = 2.0**62


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    rows = matrix.shape[0] // 2
    columns = matrix.shape[1] // 2
    return (
        matrix[:rows, :columns],
        matrix[:rows, columns:],
        matrix[rows:, :columns],
        matrix[rows:, columns:],
    )


def _multiply(a: np.ndarray, b: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return np.einsum("ik,kj->ij", a, b)
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(a), _split_quadrants(
        b
    )
    m1 = _multiply(a11 + a22, b11 + b22, levels - 1)
    m2 = _multiply(a21 + a22, b11, levels - 1)
    m3 = _multiply(a11, b12 - b22, levels - 1)
    m4 = _multiply(a22, b21 - b11, levels - 1)
    m5 = _multiply(a11 + a12, b22, levels - 1)
    m6 = _multiply(a21 - a11, b11 + b12, levels - 1)
    m7 = _multiply(a12 - a22, b21 + b22, levels - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _pad_matrix(matrix: np.ndarray, rows: int, columns: int) -> np.ndarray:
    padded = np.zeros((rows, columns), np.int64)
    padded[: matrix.shape[0], : matrix.shape[1]] = matrix
    return padded


def strassen_product(
    a: np.ndarray, b: np.ndarray, leaf_side: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``a @ b`` modulo 2 ** 64, zero-padding and halving dimensions until the smallest is <= ``leaf_side``."""
    dims = a.shape[0], max(a.shape[1], b.shape[0]), b.shape[1]
    levels = (max(min(dims) - 1, 0) // leaf_side).bit_length()
    rows, inner, columns = (dim + -dim % 2**levels for dim in dims)
    return _multiply(
        _pad_matrix(a, rows, inner), _pad_matrix(b, inner, columns), levels
    )[: dims[0], : dims[2]]


def inner_products(
    anchors: np.ndarray, candidates: np.ndarray, leaf_side: int = LEAF_SIZE
) -> np.ndarray:
    """Compute all anchor-candidate inner products. Both inputs hold integer-valued row vectors stored as doubles."""
    a, b = (
        np.clip(matrix, -_INT64_SAFE_LIMIT, _INT64_SAFE_LIMIT)
        for matrix in (anchors, candidates)
    )
    products = strassen_product(a.astype(np.int64), b.astype(np.int64).T, leaf_side)
    a_norms = np.linalg.norm(a, axis=1)
    b_norms = np.linalg.norm(b, axis=1)
    if a_norms.max(initial=0) * b_norms.max(initial=0) >= _INT64_SAFE_LIMIT:
        for row, column in np.argwhere(np.outer(a_norms, b_norms) >= _INT64_SAFE_LIMIT):
            exact_product = sum(
                int(x) * int(y) for x, y in zip(anchors[row], candidates[column])
            )
            products[row, column] = min(
                max(exact_product, -SATURATED_SCORE), SATURATED_SCORE
            )
    return products
