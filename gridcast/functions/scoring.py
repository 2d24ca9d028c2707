"""Expressions over model outputs and game results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound of a log term in binary cross-entropy, so p = 0 or 1 stays finite.
LOG_FLOOR = -100.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold(prob, cut: float = 0.5, inclusive: bool = False) -> Column:
    """Class of a probability: 1 above the cut (or at it, when inclusive)."""
    p = _col(prob)
    hit = p >= F.lit(cut) if inclusive else p > F.lit(cut)
    return F.when(p.isNotNull(), hit.cast("int"))


def argmax(scores) -> Column:
    """0-based index of the largest score, first on ties; null when the
    array is empty or holds a null."""
    a = _col(scores)
    bad = (F.size(a) <= 0) | F.exists(a, lambda x: x.isNull())
    return F.when(a.isNotNull() & ~bad,
                  (F.array_position(a, F.array_max(a)) - 1).cast("int"))


def score_to_probability(score) -> Column:
    """Map a score in [-1, 1] to a probability in [0, 1]."""
    return (_col(score) + F.lit(1.0)) / F.lit(2.0)


def home_win_label(home_pts, visitor_pts) -> Column:
    """1 when the home side scored more, else 0 (ties and missing points are 0)."""
    return F.coalesce((_col(home_pts) > _col(visitor_pts)).cast("int"), F.lit(0))


def outcome_class(home_pts, visitor_pts) -> Column:
    """0 visitor win, 1 tie, 2 home win; null when a point value is missing."""
    h, v = _col(home_pts), _col(visitor_pts)
    return (F.when(h.isNull() | v.isNull(), F.lit(None).cast("int"))
            .when(h > v, F.lit(2)).when(h == v, F.lit(1)).otherwise(F.lit(0)))


def bounded_log(x) -> Column:
    """Natural log floored at LOG_FLOOR; log(0) gives the floor."""
    v = _col(x)
    return F.when(v <= 0, F.lit(LOG_FLOOR)).otherwise(F.greatest(F.ln(v), F.lit(LOG_FLOOR)))
