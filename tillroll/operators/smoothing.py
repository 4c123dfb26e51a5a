"""Damped additive exponential smoothing for one weekly series (NumPy).

The model (Hyndman and Athanasopoulos, Forecasting: Principles and Practice,
ch. 8), with period m (0 for no season):

    fit[t] = l + phi*b + s[t-m]
    l'     = alpha*(y[t] - s[t-m]) + (1-alpha)*(l + phi*b)
    b'     = beta*(l' - l) + (1-beta)*phi*b
    s[t]   = gamma*(y[t] - l - phi*b) + (1-gamma)*s[t-m]
    h steps ahead: l + (phi + ... + phi^h)*b + latest s for that phase

Start values: with a season, l is the first season's mean, b the change of
the season means from the first to the second season over m, and s the first
season less l; without one, l and b come from a straight line fitted to the
first ten points. The smoothing weights and the damping factor minimise the
sum of squared one-step errors: a grid, evaluated for all candidates at once,
followed by a few rounds of coordinate refinement around the best point.

This runs inside Spark tasks on one series at a time; a series holds one value
per week, so its length is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillroll.session import ship_by_value

ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
BETAS = (0.01, 0.05, 0.1, 0.2)
GAMMAS = (0.01, 0.05, 0.1, 0.3)
PHIS = (0.8, 0.88, 0.94, 0.98)
PHI_BOUNDS = (0.8, 0.98)
REFINE_ROUNDS = 6


@dataclass
class Fit:
    alpha: float
    beta: float
    gamma: float
    phi: float
    sse: float
    forecast: np.ndarray


def _start(y: np.ndarray, period: int):
    if period:
        first, second = y[:period], y[period:2 * period]
        level = first.mean()
        trend = (second.mean() - level) / period
        return level, trend, first - level
    k = min(10, len(y))
    if k >= 2:
        slope, intercept = np.polyfit(np.arange(k, dtype=float), y[:k], 1)
    else:
        slope, intercept = 0.0, float(y[0])
    return intercept - slope, slope, None


def _run(y, period, a, b, g, p, start):
    """Filter the series for K parameter sets at once; returns SSE and states."""
    level0, trend0, season0 = start
    k = a.shape[0]
    level = np.full(k, level0, dtype=float)
    trend = np.full(k, trend0, dtype=float)
    season = np.tile(season0, (k, 1)) if period else None
    sse = np.zeros(k)
    for t, yt in enumerate(y):
        damped = p * trend
        if period:
            j = t % period
            st = season[:, j].copy()
            err = yt - (level + damped + st)
            new_level = a * (yt - st) + (1 - a) * (level + damped)
            season[:, j] = g * (yt - level - damped) + (1 - g) * st
        else:
            err = yt - (level + damped)
            new_level = a * yt + (1 - a) * (level + damped)
        sse += err * err
        trend = b * (new_level - level) + (1 - b) * damped
        level = new_level
    return sse, level, trend, season


def _forecast(n, period, p, level, trend, season, horizon):
    steps = np.arange(1, horizon + 1)
    cum_phi = np.cumsum(p ** steps)
    out = level + cum_phi * trend
    if period:
        out = out + season[(n + steps - 1) % period]
    return out


def fit_damped(y, period: int = 0, horizon: int = 8) -> Fit:
    """Fit the damped additive model (seasonal when ``period``) and forecast."""
    y = np.asarray(y, dtype=float)
    if period and len(y) < 2 * period:
        raise ValueError("a seasonal fit needs at least two full seasons")
    start = _start(y, period)
    gammas = GAMMAS if period else (0.0,)
    grid = np.array(np.meshgrid(ALPHAS, BETAS, gammas, PHIS, indexing="ij")).reshape(4, -1)
    sse = _run(y, period, *grid, start)[0]
    best = grid[:, int(np.argmin(sse))].copy()
    best_sse = float(np.min(sse))
    lower = np.array([0.0, 0.0, 0.0, PHI_BOUNDS[0]])
    upper = np.array([1.0, 1.0, 1.0 if period else 0.0, PHI_BOUNDS[1]])
    step = np.array([0.05, 0.02, 0.05 if period else 0.0, 0.02])
    for _ in range(REFINE_ROUNDS):
        cands = [best]
        for d in range(4):
            if step[d] == 0:
                continue
            for sign in (-1.0, 1.0):
                c = best.copy()
                c[d] = np.clip(c[d] + sign * step[d], lower[d], upper[d])
                cands.append(c)
        cand = np.array(cands).T
        sse = _run(y, period, *cand, start)[0]
        i = int(np.argmin(sse))
        if sse[i] < best_sse:
            best, best_sse = cand[:, i].copy(), float(sse[i])
        step = step / 2
    one = [np.array([v]) for v in best]
    _, level, trend, season = _run(y, period, *one, start)
    fc = _forecast(len(y), period, best[3], level[0], trend[0],
                   season[0] if period else None, horizon)
    return Fit(float(best[0]), float(best[1]), float(best[2]), float(best[3]), best_sse, fc)


def seasonal_or_trend(y, period: int = 52, horizon: int = 8) -> tuple[str, Fit]:
    """Seasonal model with two full seasons of history, else trend-only."""
    if len(y) >= 2 * period:
        return "Holt-Winters", fit_damped(y, period, horizon)
    return "Double Exp (Trend-only)", fit_damped(y, 0, horizon)


ship_by_value(__name__)
