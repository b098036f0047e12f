"""Largest eigenpairs of a symmetric matrix that is only known by its products with blocks of vectors.

A subspace grows by corrections. Rayleigh-Ritz finds the best eigenpairs within it; those whose
residual has reached double precision are locked. For each of the others, the projected correction
equation (I - QQ')(A - e)(I - QQ')t = -r is solved roughly by MINRES, where Q holds the current
vectors, locked ones included. All equations advance together, so a step costs one product with a block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

#: MINRES steps for one correction, and the fall of its residual that ends them early.
STEPS, FALL = 8, 0.1
#: A residual of so many rounding errors of the largest eigenvalue is double precision.
ROUNDINGS = 32
#: Blocks in the subspace before it is restarted from its best vectors.
BLOCKS = 8


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", a, b)


def minres(product: Product, right: np.ndarray) -> np.ndarray:
    """Solve A x = b for each column b, all with the same number of products."""
    x, norm = np.zeros_like(right), np.linalg.norm(right, axis=0)
    beta, goal = norm.copy(), FALL * norm
    v_old, v = np.zeros_like(right), right / norm
    w_old, w = np.zeros_like(right), np.zeros_like(right)
    c_old, c, s_old, s = np.ones_like(norm), np.ones_like(norm), np.zeros_like(norm), np.zeros_like(norm)
    left = norm.copy()
    for step in range(STEPS):
        z = product(v) - (beta * v_old if step else 0)
        alpha = dots(v, z)
        z -= alpha * v
        after = np.linalg.norm(z, axis=0)
        before = beta if step else np.zeros_like(beta)
        rho0 = c * alpha - c_old * s * before
        rho1, rho2, rho3 = np.hypot(rho0, after), s * alpha + c_old * c * before, s_old * before
        c_old, s_old = c, s
        safe = np.where(rho1 > 0, rho1, 1)
        c, s = rho0 / safe, after / safe
        w_old, w = w, (v - rho3 * w_old - rho2 * w) / safe
        x += c * left * w
        left = -s * left
        if (np.abs(left) <= goal).all() or not after.all():
            break
        v_old, v, beta = v, z / after, after
    return x


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A basis of what `new` adds to an orthonormal basis."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-8]
    return new


def largest_eigenpairs(product: Product, dims: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    count = min(count, dims)
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(dims, min(dims, count + 4))))[0]
    image = product(basis)
    while True:
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        turn = turn[:, ::-1]
        e, x = values[::-1][:count], basis @ turn[:, :count]
        residual = image @ turn[:, :count] - x * e
        goal = ROUNDINGS * np.finfo(float).eps * max(e[0], np.finfo(float).tiny)
        open_ = np.linalg.norm(residual, axis=0) > goal
        if not open_.any() or basis.shape[1] == dims:
            return e, x
        if basis.shape[1] > BLOCKS * count:
            keep = turn[:, :2 * count]
            basis, image = basis @ keep, image @ keep

        def projected(t: np.ndarray, q: np.ndarray = x, shift: np.ndarray = e[open_]) -> np.ndarray:
            t = t - q @ (q.T @ t)
            t = product(t) - shift * t
            return t - q @ (q.T @ t)

        right = -residual[:, open_]
        new = orthonormal(minres(projected, right - x @ (x.T @ right)), basis)
        if not new.shape[1]:
            return e, x
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
