"""Plain Python versions of the trend statistics, pair by pair."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import mean, median

COLUMNS = ["status", "s", "var_s", "tau", "z", "sen_slope", "significance"]


def seasonal_test(points: list[tuple], eligible: bool | None = None) -> tuple:
    """The compat test on ``(season, date, value)`` points; values are compared within a season only."""
    seasons = defaultdict(list)
    for season, day, value in sorted(points, key=lambda p: p[1]):
        seasons[season].append((day, value))
    if eligible is None:
        eligible = len({day.year for _, day, _ in points}) >= 2
    score, variance, taus, slopes = 0, 0.0, [], []
    for rows in seasons.values():
        n = len(rows)
        if n < 2:
            continue
        signs = [(b > a) - (b < a) for i, (_, a) in enumerate(rows) for _, b in rows[i + 1:]]
        slopes += [(b - a) / (later - day).days * 365.25
                   for i, (day, a) in enumerate(rows) for later, b in rows[i + 1:]]
        values = [v for _, v in rows]
        ties = sum(t * (t - 1) * (2 * t + 5) for t in map(values.count, set(values)))
        score += sum(signs)
        variance += math.floor((n * (n - 1) * (2 * n + 5) - ties) / 18 * 100 + 0.5) / 100
        taus.append(sum(signs) / len(signs))
    if not eligible:
        return ("insufficient", *[None] * 6)
    if not variance:
        return ("degenerate", *[None] * 6)
    z = (score + 1) / math.sqrt(variance)
    return ("ok", score, variance, mean(taus), z, median(slopes), f"p value {'below' if abs(z) > 1.96 else 'above'} .05")


def residuals(pairs: list[tuple[float, float]]) -> list[float]:
    """What the least-squares line of the second values on the first leaves of the second."""
    ax, ay = mean(x for x, _ in pairs), mean(y for _, y in pairs)
    slope = sum((x - ax) * (y - ay) for x, y in pairs) / sum((x - ax) ** 2 for x, _ in pairs)
    return [y - ay - slope * (x - ax) for x, y in pairs]
