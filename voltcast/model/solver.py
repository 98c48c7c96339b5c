"""Maximum a posteriori solve of one series' model (NumPy, used inside grouped tasks).

Minimises ``RSS / (2 s^2) + n ln s + 2 s^2 + sum(prec_j w_j^2) / 2 + sum(l1_j |w_j|)`` over
the coefficients ``w`` and the noise scale ``s``. For fixed ``s`` the Gaussian block is
eliminated exactly and the small lasso in the trend changes is solved by feature-sign
search; ``s`` then has the closed form ``s^2 = (sqrt(n^2 + 16 RSS) - n) / 8``.
"""

from __future__ import annotations

import numpy as np

SIGMA_FLOOR = 1e-6


def _objective_l1(Q: np.ndarray, c: np.ndarray, lam: np.ndarray, z: np.ndarray) -> float:
    return 0.5 * float(z @ Q @ z) - float(c @ z) + float(lam @ np.abs(z))


def _lasso(Q: np.ndarray, c: np.ndarray, lam: np.ndarray, z: np.ndarray,
           tol: float = 1e-12, max_steps: int = 1000) -> np.ndarray:
    """argmin 0.5 z'Qz - c'z + sum(lam |z|) for positive definite Q, by feature-sign search.

    On a guessed sign pattern the problem is a linear solve; a step towards that
    solution stops where a coefficient would change sign (it leaves the active set),
    and a zero coefficient whose gradient exceeds its penalty joins it. The objective
    falls at every step, so the search ends after finitely many steps at the exact
    optimum, whatever the conditioning of Q (coordinate descent crawls when the trend
    hinges are nearly collinear).
    """
    p = len(c)
    if p == 0:
        return z
    z = z.copy()
    for _ in range(max_steps):
        grad = Q @ z - c
        zero = z == 0
        viol = np.where(zero, np.abs(grad) - lam, -np.inf)
        active = ~zero
        # Optimality of the nonzero coefficients on their current signs.
        on_signs = (not active.any()
                    or np.max(np.abs(grad[active] + lam[active] * np.sign(z[active])))
                    <= tol * max(1.0, float(np.max(np.abs(c)))))
        if on_signs:
            j = int(np.argmax(viol))
            if viol[j] <= tol * max(1.0, float(lam[j])):
                return z
            active = active.copy()
            active[j] = True
            theta = np.sign(z)
            theta[j] = -np.sign(grad[j])
        else:
            theta = np.sign(z)
        idx = np.flatnonzero(active)
        target = np.zeros(p)
        try:
            target[idx] = np.linalg.solve(Q[np.ix_(idx, idx)], c[idx] - lam[idx] * theta[idx])
        except np.linalg.LinAlgError:
            target[idx] = np.linalg.lstsq(Q[np.ix_(idx, idx)], c[idx] - lam[idx] * theta[idx],
                                          rcond=None)[0]
        # Candidate points: the target and every point where a coefficient crosses zero.
        best, best_obj = target, None
        if np.all(np.sign(target[idx]) == theta[idx]):
            best_obj = _objective_l1(Q, c, lam, target)
        else:
            d = target - z
            for k in idx:
                if d[k] != 0 and z[k] != 0 and np.sign(target[k]) != np.sign(z[k]):
                    step = -z[k] / d[k]
                    if 0 < step < 1:
                        cand = z + step * d
                        cand[k] = 0.0
                        obj = _objective_l1(Q, c, lam, cand)
                        if best_obj is None or obj < best_obj:
                            best, best_obj = cand, obj
            t_obj = _objective_l1(Q, c, lam, target)
            if best_obj is None or t_obj < best_obj:
                best, best_obj = target, t_obj
        best = best.copy()
        best[np.abs(best) < 1e-15] = 0.0
        if np.array_equal(best, z):
            return z
        z = best
    return z


def map_fit(X: np.ndarray, y: np.ndarray, prec: np.ndarray, l1: np.ndarray,
            max_iter: int = 200, tol: float = 1e-9) -> tuple[np.ndarray, float, int, bool]:
    """Return (coefficients, sigma, iterations, converged) for one design matrix.

    Coefficients without an ``l1`` weight need a positive precision. They are rotated once so that
    their equations are diagonal for every noise scale. No large sums are subtracted, so a series
    with fewer days than coefficients, whose noise goes to its floor, is solved as exactly as others.
    """
    n, p = X.shape
    sparse = l1 > 0
    gauss = ~sparse
    # The triangular factor has all that the fit needs of the days.
    R = np.linalg.qr(np.column_stack([X[:, gauss], X[:, sparse], y]), mode="r")
    k = int(gauss.sum())
    scale = prec[gauss] ** -0.5
    U, root, Vt = np.linalg.svd(R[:, :k] * scale, full_matrices=False)
    turned = U.T @ R[:, k:]
    rest = R[:, k:] - U @ turned
    hinges, load = turned[:, :-1], turned[:, -1]
    free = rest.T @ rest
    z, w = np.zeros(p - k), np.zeros(p)
    s2 = max(float(np.var(y)), SIGMA_FLOOR ** 2) if n > 1 else 0.25
    before = None
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        share = 1.0 / (root ** 2 + s2)
        Q = (hinges.T * share) @ hinges + free[:-1, :-1] / s2 + np.diag(prec[sparse])
        c = (hinges.T * share) @ load + free[:-1, -1] / s2
        z = _lasso(Q, c, l1[sparse], z)
        left = load - hinges @ z
        w[sparse], w[gauss] = z, scale * (Vt.T @ (root * share * left))
        unexplained = rest[:, -1] - rest[:, :-1] @ z
        rss = float(np.sum((s2 * share * left) ** 2) + unexplained @ unexplained)
        found = max(2.0 * rss / (np.sqrt(n * n + 16.0 * rss) + n), SIGMA_FLOOR ** 2)
        gap = found - s2
        if abs(gap) <= tol * s2:
            converged = True
            break
        # A secant step where it stays near the variance just found, else that variance.
        ahead = found
        if before is not None and gap != before[1]:
            secant = s2 - gap * (s2 - before[0]) / (gap - before[1])
            ahead = secant if 0.5 * found < secant < 2 * found else found
        before, s2 = (s2, gap), ahead
    return w, float(np.sqrt(s2)), it, converged


def objective(X, y, w, sigma, prec, l1) -> float:
    """The minimised negative log posterior, up to a constant (for tests)."""
    n = len(y)
    r = y - X @ w
    return (float(r @ r) / (2 * sigma ** 2) + n * np.log(sigma) + 2 * sigma ** 2
            + 0.5 * float(np.sum(prec * w * w)) + float(np.sum(l1 * np.abs(w))))
