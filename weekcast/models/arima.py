"""Per-series unit-root tests and ARIMA-family forecasts.

These steps are sequential within one series (recursions over time) or small least-squares
solves, so each series is handled by ``applyInPandas`` grouped by the series key: Spark
shuffles the series to tasks and runs them in parallel, and one task holds one series
(bounded by its number of weeks). Estimation uses the Hannan-Rissanen regressions
(a long autoregression gives innovations, then least squares on lagged values and
innovations), and forecast bounds come from the psi-weights of the fitted model.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

# MacKinnon (1994) approximate p-value surface of the Dickey-Fuller t statistic, regression
# with a constant and one series: bounds of the surface, the switch point between its two
# polynomials, and the polynomial coefficients (small and large p-value regions).
TAU_MAX_C = 2.74
TAU_MIN_C = -18.83
TAU_STAR_C = -1.61
TAU_C_SMALLP = (2.1659, 1.4412, 0.038269)
TAU_C_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)


def norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def mackinnon_p(stat: float) -> float:
    """Approximate p-value of an ADF statistic (constant, no trend)."""
    if stat > TAU_MAX_C:
        return 1.0
    if stat < TAU_MIN_C:
        return 0.0
    coef = TAU_C_SMALLP if stat <= TAU_STAR_C else TAU_C_LARGEP
    return norm_cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def ols(y: np.ndarray, X: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, resid, float(resid @ resid)


def _adf_design(y: np.ndarray, p: int, start: int):
    """Rows t = start..N-1 of dy_t on [1, y_(t-1), dy_(t-1..t-p)]."""
    dy = np.diff(y, prepend=np.nan)
    t = np.arange(start, len(y))
    cols = [np.ones(len(t)), y[t - 1]] + [dy[t - j] for j in range(1, p + 1)]
    return dy[t], np.column_stack(cols)


def adf_test(y: np.ndarray) -> dict | None:
    """Augmented Dickey-Fuller with the lag chosen by AIC on a common sample, then refitted."""
    n = len(y)
    pmax = int(math.ceil(12 * (n / 100.0) ** 0.25))
    best = None
    for p in range(pmax + 1):
        yy, X = _adf_design(y, p, pmax + 1)
        if len(yy) <= X.shape[1]:
            continue
        _, _, ssr = ols(yy, X)
        m = len(yy)
        llf = -m / 2 * (math.log(2 * math.pi) + math.log(max(ssr, 1e-300) / m) + 1)
        aic = -2 * llf + 2 * X.shape[1]
        if best is None or aic < best[0] - 1e-12:
            best = (aic, p)
    if best is None:
        return None
    p = best[1]
    yy, X = _adf_design(y, p, p + 1)
    beta, _, ssr = ols(yy, X)
    m, k = X.shape
    if m <= k:
        return None
    cov = ssr / (m - k) * np.linalg.pinv(X.T @ X)
    se = math.sqrt(max(cov[1, 1], 1e-300))
    stat = float(beta[1] / se)
    pv = mackinnon_p(stat)
    return {"stat": stat, "lag": p, "n_obs": m, "p_value": pv, "stationary": pv < 0.05}


def lagmat(x: np.ndarray, lags) -> np.ndarray:
    n = len(x)
    out = np.full((n, len(lags)), np.nan)
    for i, k in enumerate(lags):
        out[k:, i] = x[: n - k]
    return out


def hannan_rissanen(w: np.ndarray, ar_lags, ma_lags, long_order: int | None = None):
    """Least-squares ARMA fit on lag sets; returns (const, ar, ma, sigma2, aic) or None."""
    ar_lags, ma_lags = list(ar_lags), list(ma_lags)
    n = len(w)
    if ma_lags:
        m = long_order or max(10, max(ar_lags + ma_lags, default=0) + 5)
        if n <= 3 * m:
            return None
        L = lagmat(w, range(1, m + 1))
        X = np.column_stack([np.ones(n - m), L[m:]])
        _, e_tail, _ = ols(w[m:], X)
        e = np.concatenate([np.zeros(m), e_tail])
        start = m + max(ma_lags)
    else:
        e = np.zeros(n)
        start = 0
    start = max(start, max(ar_lags, default=0))
    if n - start <= len(ar_lags) + len(ma_lags) + 2:
        return None
    cols = [np.ones(n)]
    if ar_lags:
        cols.append(lagmat(w, ar_lags))
    if ma_lags:
        cols.append(lagmat(e, ma_lags))
    X = np.column_stack(cols)[start:]
    beta, resid, ssr = ols(w[start:], X)
    m = len(resid)
    sigma2 = ssr / m
    aic = m * math.log(max(sigma2, 1e-300)) + 2 * (X.shape[1] + 1)
    k = len(ar_lags)
    return float(beta[0]), dict(zip(ar_lags, beta[1:1 + k])), dict(zip(ma_lags, beta[1 + k:])), sigma2, aic, e


def difference_operator(d: int, seasonal_d: int = 0, period: int = 0) -> np.ndarray:
    """Coefficients of (1-B)^d (1-B^s)^D as a polynomial in B."""
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(seasonal_d):
        s = np.zeros(period + 1)
        s[0], s[period] = 1.0, -1.0
        poly = np.convolve(poly, s)
    return poly


def forecast(y: np.ndarray, d: int, seasonal_d: int, period: int, fit, steps: int, z: float = 1.96):
    """Mean forecasts and bounds on the original scale from a fit on the differenced series."""
    const, ar, ma, sigma2, _, e = fit
    diff = difference_operator(d, seasonal_d, period)
    w = np.convolve(y, diff)[len(diff) - 1: len(y)] if len(diff) > 1 else y.copy()
    w_ext = list(w)
    e_ext = list(e[-len(w):]) if len(e) >= len(w) else [0.0] * (len(w) - len(e)) + list(e)
    for _ in range(steps):
        v = const + sum(a * w_ext[-k] for k, a in ar.items() if k <= len(w_ext))
        v += sum(b * e_ext[-k] for k, b in ma.items() if k <= len(e_ext))
        w_ext.append(v)
        e_ext.append(0.0)
    y_ext = list(y)
    order = len(diff) - 1
    for i in range(steps):
        v = w_ext[len(w) + i] - sum(diff[j] * y_ext[-j] for j in range(1, order + 1))
        y_ext.append(v)
    # psi-weights of the full model on y: AR operator (1 - sum a B^k) times the differencing.
    phi = np.zeros(max(list(ar) + [0]) + 1)
    phi[0] = 1.0
    for k, a in ar.items():
        phi[k] -= a
    full = np.convolve(phi, diff)
    psi = [1.0]
    for k in range(1, steps):
        v = ma.get(k, 0.0) - sum(full[i] * psi[k - i] for i in range(1, min(k, len(full) - 1) + 1))
        psi.append(v)
    var = sigma2 * np.cumsum(np.square(psi))
    mean = np.array(y_ext[len(y):])
    half = z * np.sqrt(var)
    return mean, mean - half, mean + half


def auto_order(y: np.ndarray, max_p: int = 5, max_q: int = 5, max_d: int = 2):
    """Choose d by repeated ADF tests, then (p, q) by a stepwise AIC search."""
    d, w = 0, y.astype(float)
    while d < max_d and len(w) > 20:
        t = adf_test(w)
        if t is None or t["stationary"]:
            break
        w = np.diff(w)
        d += 1
    cache = {}

    def score(p, q):
        if (p, q) not in cache:
            fit = hannan_rissanen(w, range(1, p + 1), range(1, q + 1))
            cache[(p, q)] = (fit[4], fit) if fit else (float("inf"), None)
        return cache[(p, q)][0]

    cands = [(2, 2), (0, 0), (1, 0), (0, 1)]
    best = min(cands, key=lambda pq: (score(*pq), pq))
    improved = True
    while improved:
        improved = False
        p, q = best
        for dp, dq in ((1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-1, -1)):
            cand = (p + dp, q + dq)
            if 0 <= cand[0] <= max_p and 0 <= cand[1] <= max_q and score(*cand) < score(*best) - 1e-9:
                best, improved = cand, True
    return d, best, cache[best][1]


def stationarity_frame(pdf: pd.DataFrame, key: str, value: str, min_rows: int = 20) -> pd.DataFrame:
    y = pdf.sort_values("week_start_date")[value].to_numpy(dtype=float)
    cols = [key, "stat", "lag", "n_obs", "p_value", "stationary"]
    if len(y) < min_rows or np.var(y) == 0:
        return pd.DataFrame(columns=cols)
    r = adf_test(y)
    if r is None:
        return pd.DataFrame(columns=cols)
    return pd.DataFrame([{key: pdf[key].iloc[0], **r}])[cols]


def auto_arima_frame(pdf: pd.DataFrame, key: str, value: str, until: str, min_rows: int = 30) -> pd.DataFrame:
    """Orders and forecasts of one series, up to the week in its column ``until``."""
    pdf = pdf.sort_values("week_start_date")
    steps = max(0, (pd.Timestamp(pdf[until].iloc[0]) - pd.Timestamp(pdf["week_start_date"].iloc[-1])).days // 7)
    y = pdf[value].to_numpy(dtype=float)
    cols = [key, "last_week", "p", "d", "q", "aic", "forecasts"]
    if len(y) < min_rows or np.var(y) == 0:
        return pd.DataFrame(columns=cols)
    d, (p, q), fit = auto_order(y)
    if fit is None:
        return pd.DataFrame(columns=cols)
    mean, _, _ = forecast(y, d, 0, 0, fit, steps)
    return pd.DataFrame([{key: pdf[key].iloc[0], "last_week": pdf["week_start_date"].iloc[-1], "p": p, "d": d,
                          "q": q, "aic": fit[4], "forecasts": [float(v) for v in mean]}])[cols]


def sarima_frame(pdf: pd.DataFrame, key: str, value: str, order, seasonal, period: int, steps: int) -> pd.DataFrame:
    """Forecasts and bounds of one series; they are null with a ``reason`` where it cannot be fitted."""
    y = pdf.dropna(subset=[value]).sort_values("week_start_date")[value].to_numpy(dtype=float)
    p, d, q = order
    sp, sd, sq = seasonal
    cols = [key, "step", "forecast", "lower", "upper", "reason"]
    result = lambda mean, lo, hi, reason: pd.DataFrame({
        key: pdf[key].iloc[0], "step": np.arange(1, steps + 1), "forecast": mean, "lower": lo, "upper": hi, "reason": reason})[cols]
    diff = difference_operator(d, sd, period)
    least = len(diff) + 3 * (max(q, sq * period) + 10) + 1
    if len(y) < least:
        return result(None, None, None, f"fewer than {least} reported weeks")
    if np.var(y) == 0:
        return result(None, None, None, "all reported weeks are equal")
    w = np.convolve(y, diff)[len(diff) - 1: len(y)]
    ar_lags = sorted(set(range(1, p + 1)) | {k * period + j for k in range(1, sp + 1) for j in range(0, p + 1)})
    ma_lags = sorted(set(range(1, q + 1)) | {k * period for k in range(1, sq + 1)})
    fit = hannan_rissanen(w, ar_lags, ma_lags, long_order=max(20, q + 5))
    if fit is None:  # the seasonal difference stays, but its autoregressive lags reach back too far
        fit = hannan_rissanen(w, [k for k in ar_lags if k < period], ma_lags, long_order=max(20, q + 5))
    if fit is None:
        return result(None, None, None, "too few reported weeks for the seasonal lags")
    return result(*forecast(y, d, sd, period, fit, steps), None)
