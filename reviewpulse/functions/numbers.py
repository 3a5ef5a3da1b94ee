"""Shares, scores and their text forms.

Every share and score divides once and rounds once, halves away from zero
(``F.round``, never ``F.bround``).  The NPS is ``100 * (P - D) / n`` rounded
after the subtraction: subtracting two rounded (or two unrounded) shares
leaves floating-point noise that can flip an exact half.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nps_standard_error(promoters, detractors, total) -> Column:
    """Standard error of an NPS in points: ``100 * sqrt((p + d - (p - d)^2) / n)``
    with ``p`` and ``d`` the promoter and detractor fractions."""
    p, d, n = (_col(c).cast("double") for c in (promoters, detractors, total))
    net = (p - d) / n
    return F.lit(100.0) * F.sqrt(((p + d) / n - net * net) / n)


def percent_of(part, whole) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0."""
    return F.try_divide(F.lit(100.0) * _col(part), _col(whole))


def share(part, whole, places: int = 1) -> Column:
    """A rounded percentage share."""
    return F.round(percent_of(part, whole), places)


def nps(promoters, detractors, total, places: int = 1) -> Column:
    """Net Promoter Score, divided once and rounded once."""
    return F.round(percent_of(_col(promoters) - _col(detractors), total), places)


def format_percent(x) -> Column:
    """A 1-decimal share as text ending in '%', such as '61.0%'."""
    return F.concat(_col(x).cast("string"), F.lit("%"))


def round_score(x, places: int = 1) -> Column:
    """Round halves away from zero."""
    return F.round(_col(x), places)


def mean_of_rounded(score, places: int = 1) -> Column:
    """Exact mean of scores that are already rounded to ``places`` decimals.

    The scores are summed as integers (score * 10**places), divided once and
    rounded once, so the result does not depend on summation order.
    """
    scale = 10 ** places
    scaled = F.round(_col(score) * scale).cast("long")
    return F.round(F.try_divide(F.sum(scaled), F.count(scaled)), 0) / F.lit(float(scale))


def mean_rounded(total, count, places: int) -> Column:
    """``round(total / count, places)``; NULL when the count is 0."""
    return F.round(F.try_divide(_col(total), _col(count)), places)
