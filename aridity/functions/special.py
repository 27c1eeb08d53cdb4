"""Special functions for the standardized indices.

Log-gamma (used by the Pearson III fit) is plain arithmetic and stays a Spark column
expression inside whole-stage code generation. The index transform itself – the
regularized incomplete gamma function, which needs iteration, followed by the clipped
normal quantile – runs as one Arrow-batched pandas UDF per distribution over NumPy
arrays; keeping the long quantile polynomial out of the JVM expression tree also keeps
generated code small.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wichura (1988), algorithm AS 241 (PPND16): rational approximations of the normal
# quantile. Coefficients in ascending powers; the first set covers |p - 0.5| <= 0.425,
# the second the tails with r <= 5, the third the far tails.
AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
           1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
           3.3430575583588128105e4, 2.5090809287301226727e3]
AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
           2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
           5.2264952788528545610e3]
AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
           3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
           2.27238449892691845833e-2, 7.74545014278341407640e-4]
AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0,
           6.89767334985100004550e-1, 1.48103976427480074590e-1,
           1.51986665636164571966e-2, 5.47593808499534494600e-4,
           1.05075007164441684324e-9]
AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
           2.96560571828504891230e-1, 2.65321895265761230930e-2,
           1.24266094738807843860e-3, 2.71155556874348757815e-5,
           2.01033439929228813265e-7]
AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1,
           1.48753612908506148525e-2, 7.86869131145613259100e-4,
           1.84631831751005468180e-5, 1.42151175831644588870e-7,
           2.04426310338993978564e-15]

# Bound of the standardized indices.
INDEX_BOUND = 3.09


# Stirling series coefficients for ln Γ(z), z >= 7: 1/12, -1/360, 1/1260, -1/1680, 1/1188.
_STIRLING = [1.0 / 12, -1.0 / 360, 1.0 / 1260, -1.0 / 1680, 1.0 / 1188]
_HALF_LN_2PI = 0.5 * math.log(2 * math.pi)


def lgamma(z: Column) -> Column:
    """ln Γ(z) for z > 0 as a column expression (shift by 7, then Stirling)."""
    shifted = z + F.lit(7.0)
    inv = F.lit(1.0) / shifted
    inv2 = inv * inv
    series = F.lit(0.0)
    for c in reversed(_STIRLING):
        series = series * inv2 + F.lit(c)
    stirling = ((shifted - F.lit(0.5)) * F.log(shifted) - shifted + F.lit(_HALF_LN_2PI)
                + series * inv)
    product = z
    for k in range(1, 7):
        product = product * (z + F.lit(float(k)))
    return stirling - F.log(product)


def lgamma_np(z: np.ndarray) -> np.ndarray:
    """ln Γ(z) for z > 0 on arrays, the same shifted Stirling series."""
    z = np.asarray(z, dtype=float)
    s = z + 7.0
    inv = 1.0 / s
    inv2 = inv * inv
    series = np.zeros_like(s)
    for c in reversed(_STIRLING):
        series = series * inv2 + c
    out = (s - 0.5) * np.log(s) - s + _HALF_LN_2PI + series * inv
    prod = z.copy()
    for k in range(1, 7):
        prod = prod * (z + k)
    return out - np.log(prod)


# Shapes above this use the block series; their far tails (beyond TAIL_SIGMAS standard
# deviations) are 0 or 1 to well below double precision.
LARGE_SHAPE = 50.0
TAIL_SIGMAS = 14.0
SERIES_BLOCK = 128


def _gamma_p_large(a: np.ndarray, x: np.ndarray, eps: float = 1e-15) -> np.ndarray:
    """P(a, x) for large shapes by the power series, summed 128 terms per NumPy step.

    P = x^a e^(-x) / Γ(a + 1) · Σ_n Π_{k<=n} x / (a + k). Within TAIL_SIGMAS·√a of the
    mode the terms first grow (at most e^98) and then shrink geometrically, so the sum
    needs O(√a) terms; beyond that window P is 0 or 1 to double precision.
    """
    out = np.empty(a.shape)
    spread = TAIL_SIGMAS * np.sqrt(a) + 20.0
    high = x >= a + spread
    low = x <= a - spread
    out[high], out[low] = 1.0, 0.0
    idx = np.nonzero(~(high | low))[0]
    if idx.size == 0:
        return out
    aa, xx = a[idx], x[idx]
    total = np.ones(idx.size)
    last = np.ones(idx.size)
    steps = np.arange(1.0, SERIES_BLOCK + 1.0)
    active = np.arange(idx.size)
    k0 = 0.0
    while active.size:
        ratio = xx[active, None] / (aa[active, None] + k0 + steps)
        terms = np.cumprod(ratio, axis=1) * last[active, None]
        total[active] += terms.sum(axis=1)
        last[active] = terms[:, -1]
        r_end = ratio[:, -1]
        with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
            tail = np.where(r_end < 1.0, terms[:, -1] * r_end / (1.0 - r_end), np.inf)
        active = active[tail > eps * total[active]]
        k0 += SERIES_BLOCK
    log_pref = aa * np.log(xx) - xx - lgamma_np(aa) - np.log(aa)
    out[idx] = np.clip(np.exp(log_pref + np.log(total)), 0.0, 1.0)
    return out


# Shapes from here on use Temme's uniform asymptotic expansion.
ASYMPTOTIC_SHAPE = 1000.0
_erfc = np.vectorize(math.erfc, otypes=[float])


def _gamma_p_asymptotic(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """P(a, x) for very large shapes by Temme's uniform asymptotic expansion.

    With λ = x/a and η = sign(λ − 1)·√(2(λ − 1 − ln λ)):
    Q = ½·erfc(η·√(a/2)) + e^(−aη²/2)/√(2πa)·(c0(η) + c1(η)/a), and P = 1 − Q, where
    c0 = 1/(λ − 1) − 1/η and c1 = 1/η³ − 1/(λ − 1)³ − 1/(λ − 1)² − 1/(12(λ − 1)); near
    η = 0 their Taylor series avoid the cancellation. The truncation error is of order
    a^(-5/2), below 1e-10 from a = 1000.
    """
    d = x / a - 1.0
    with np.errstate(divide="ignore", invalid="ignore"):
        eta = np.sign(d) * np.sqrt(2.0 * (d - np.log1p(d)))
        c0 = 1.0 / d - 1.0 / eta
        c1 = 1.0 / eta ** 3 - 1.0 / d ** 3 - 1.0 / d ** 2 - 1.0 / (12.0 * d)
    near = np.abs(eta) < 0.1
    # Taylor coefficients of c0 and c1 around η = 0.
    c0_near = -1 / 3 + eta / 12 - 2 * eta ** 2 / 135 + eta ** 3 / 864 + eta ** 4 / 2835
    c1_near = -1 / 540 - eta / 288 + eta ** 2 / 378
    c0 = np.where(near, c0_near, c0)
    c1 = np.where(near, c1_near, c1)
    tail = np.exp(-0.5 * a * eta ** 2) / np.sqrt(2.0 * np.pi * a) * (c0 + c1 / a)
    q = 0.5 * _erfc(eta * np.sqrt(a / 2.0)) + tail
    return np.clip(1.0 - q, 0.0, 1.0)


def gamma_p_np(a: np.ndarray, x: np.ndarray, eps: float = 1e-15,
               max_iter: int = 200000) -> np.ndarray:
    """Regularized lower incomplete gamma P(a, x), elementwise, NaN for invalid input.

    Small shapes: a power series below x = a + 1 and a Lentz continued fraction above.
    Large shapes: the block series of :func:`_gamma_p_large`; from 1000 on (the SPEI
    offset pushes shapes into the tens of thousands) the asymptotic expansion of
    :func:`_gamma_p_asymptotic`.
    """
    a = np.asarray(a, dtype=float)
    x = np.asarray(x, dtype=float)
    out = np.full(a.shape, np.nan)
    valid = np.isfinite(a) & np.isfinite(x) & (a > 0)
    out[valid & (x <= 0)] = 0.0
    huge = valid & (x > 0) & (a >= ASYMPTOTIC_SHAPE)
    if huge.any():
        out[huge] = _gamma_p_asymptotic(a[huge], x[huge])
    big = valid & (x > 0) & (a > LARGE_SHAPE) & ~huge
    if big.any():
        out[big] = _gamma_p_large(a[big], x[big])
    work = valid & (x > 0) & ~big & ~huge
    idx = np.nonzero(work)[0]
    if idx.size == 0:
        return out
    aa, xx = a[idx], x[idx]
    log_pref = aa * np.log(xx) - xx - lgamma_np(aa)
    res = np.empty(idx.size)

    ser = xx < aa + 1.0
    if ser.any():
        sa, sx = aa[ser], xx[ser]
        ap = sa.copy()
        term = 1.0 / sa
        total = term.copy()
        active = np.ones(sa.size, dtype=bool)
        for _ in range(max_iter):
            if not active.any():
                break
            ap[active] += 1.0
            term[active] *= sx[active] / ap[active]
            total[active] += term[active]
            active &= np.abs(term) > np.abs(total) * eps
        res[ser] = total * np.exp(log_pref[ser])

    cf = ~ser
    if cf.any():
        ca, cx = aa[cf], xx[cf]
        tiny = 1e-300
        b = cx + 1.0 - ca
        c = np.full(ca.size, 1.0 / tiny)
        d = 1.0 / b
        h = d.copy()
        active = np.ones(ca.size, dtype=bool)
        i = 0
        while active.any() and i < max_iter:
            i += 1
            an = -i * (i - ca[active])
            b[active] += 2.0
            dd = an * d[active] + b[active]
            dd = np.where(np.abs(dd) < tiny, tiny, dd)
            cc = b[active] + an / c[active]
            cc = np.where(np.abs(cc) < tiny, tiny, cc)
            dd = 1.0 / dd
            delta = dd * cc
            d[active], c[active] = dd, cc
            h[active] *= delta
            done = np.abs(delta - 1.0) <= eps
            sub = np.nonzero(active)[0]
            active[sub[done]] = False
        res[cf] = 1.0 - np.exp(log_pref[cf]) * h

    out[idx] = np.clip(res, 0.0, 1.0)
    return out


def norm_cdf_np(z: np.ndarray) -> np.ndarray:
    """Standard normal CDF through P(1/2, z²/2)."""
    z = np.asarray(z, dtype=float)
    half = 0.5 * gamma_p_np(np.full(z.shape, 0.5), 0.5 * z * z)
    return np.where(z >= 0, 0.5 + half, 0.5 - half)


def _poly_np(coefs: list[float], x: np.ndarray) -> np.ndarray:
    out = np.full_like(x, coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + c
    return out


def norm_ppf_np(p: np.ndarray) -> np.ndarray:
    """Standard normal quantile (AS 241) on arrays; NaN outside (0, 1)."""
    p = np.asarray(p, dtype=float)
    out = np.full(p.shape, np.nan)
    ok = (p > 0) & (p < 1)
    q = p - 0.5
    central = ok & (np.abs(q) <= 0.425)
    if central.any():
        r = 0.180625 - q[central] ** 2
        out[central] = q[central] * _poly_np(AS241_A, r) / _poly_np(AS241_B, r)
    tail = ok & ~central
    if tail.any():
        pt = p[tail]
        r = np.sqrt(-np.log(np.minimum(pt, 1.0 - pt)))
        near = _poly_np(AS241_C, r - 1.6) / _poly_np(AS241_D, r - 1.6)
        far = _poly_np(AS241_E, r - 5.0) / _poly_np(AS241_F, r - 5.0)
        val = np.where(r <= 5.0, near, far)
        out[tail] = np.where(q[tail] < 0, -val, val)
    return out


def clipped_index_np(p: np.ndarray) -> np.ndarray:
    """Φ⁻¹(p) clipped to ±3.09; p at or beyond 0 or 1 gives the bounds, NaN stays NaN."""
    p = np.asarray(p, dtype=float)
    z = np.clip(norm_ppf_np(p), -INDEX_BOUND, INDEX_BOUND)
    z = np.where(p <= 0, -INDEX_BOUND, z)
    return np.where(p >= 1, INDEX_BOUND, z)


def _floats(s: pd.Series) -> np.ndarray:
    return s.to_numpy(dtype=float, na_value=np.nan)


def _nullable(values: np.ndarray) -> pd.Series:
    return pd.Series(values).where(~np.isnan(values), None)


def gamma_index_np(x: np.ndarray, alpha: np.ndarray, beta: np.ndarray, q: np.ndarray,
                   zero_mass: bool = False) -> np.ndarray:
    """Gamma standardized index: Φ⁻¹(q + (1 − q)·P(alpha, x/beta)), clipped.

    NaN when x or the fit is missing; a zero sum is NaN, or Φ⁻¹(q) with ``zero_mass``.
    """
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(x) & np.isfinite(alpha) & np.isfinite(beta) & np.isfinite(q) & (x != 0)
    if ok.any():
        prob = q[ok] + (1.0 - q[ok]) * gamma_p_np(alpha[ok], x[ok] / beta[ok])
        out[ok] = clipped_index_np(prob)
    if zero_mass:
        z = np.isfinite(x) & (x == 0) & np.isfinite(alpha) & np.isfinite(q)
        out[z] = clipped_index_np(q[z])
    return out


def pearson_index_np(x: np.ndarray, p0: np.ndarray, loc: np.ndarray, scale: np.ndarray,
                     skew: np.ndarray) -> np.ndarray:
    """Pearson III standardized index with the trace and out-of-support rules.

    F is the Pearson III CDF (normal when skew is 0). Then, in order: x < 0.0005 gives
    F = 0 when p0 > 0, else 0.0005; x at or beyond loc − 2·scale/skew gives 0.0005
    (positive skew) or 0.9995 (negative). The index is Φ⁻¹(p0 + (1 − p0)·F), clipped.
    """
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(x) & np.isfinite(loc) & np.isfinite(scale) & np.isfinite(skew) \
        & np.isfinite(p0)
    if not ok.any():
        return out
    xv, lv, sv, kv, pv = x[ok], loc[ok], scale[ok], skew[ok], p0[ok]
    cdf = np.empty(xv.shape)
    normal = kv == 0
    if normal.any():
        cdf[normal] = norm_cdf_np((xv[normal] - lv[normal]) / sv[normal])
    sk = ~normal
    if sk.any():
        k = kv[sk]
        a = 4.0 / (k * k)
        u = a + 2.0 * (xv[sk] - lv[sk]) / (sv[sk] * k)
        pg = gamma_p_np(a, np.maximum(u, 0.0))
        cdf[sk] = np.where(k > 0, pg, 1.0 - pg)
    cdf = np.where(xv < 0.0005, np.where(pv > 0, 0.0, 0.0005), cdf)
    with np.errstate(divide="ignore", invalid="ignore"):
        bound = lv - 2.0 * sv / kv
    cdf = np.where(sk & (kv > 0) & (xv <= bound), 0.0005, cdf)
    cdf = np.where(sk & (kv < 0) & (xv >= bound), 0.9995, cdf)
    out[ok] = clipped_index_np(pv + (1.0 - pv) * cdf)
    return out


@F.pandas_udf(T.DoubleType())
def gamma_index_udf(x: pd.Series, alpha: pd.Series, beta: pd.Series, q: pd.Series) -> pd.Series:
    """Arrow-batched gamma index; a zero sum gives NULL."""
    return _nullable(gamma_index_np(_floats(x), _floats(alpha), _floats(beta), _floats(q)))


@F.pandas_udf(T.DoubleType())
def gamma_index_mass_udf(x: pd.Series, alpha: pd.Series, beta: pd.Series,
                         q: pd.Series) -> pd.Series:
    """Arrow-batched gamma index; a zero sum gives Φ⁻¹(q)."""
    return _nullable(gamma_index_np(_floats(x), _floats(alpha), _floats(beta), _floats(q),
                                    zero_mass=True))


@F.pandas_udf(T.DoubleType())
def pearson_index_udf(x: pd.Series, p0: pd.Series, loc: pd.Series, scale: pd.Series,
                      skew: pd.Series) -> pd.Series:
    """Arrow-batched Pearson III index."""
    return _nullable(pearson_index_np(_floats(x), _floats(p0), _floats(loc), _floats(scale),
                                      _floats(skew)))
