"""The one ranking order used by every ranked output.

Products of one subclass share a vector and therefore a score, and two engines
can disagree in the last bit of a double. Scores are therefore compared after
rounding to nine decimals, undefined (null) scores rank last, and remaining
ties are broken by the product key in ascending order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def rounded_score(score: str = "score") -> Column:
    return F.round(F.col(score), SCORE_DECIMALS)


def score_order(score: str = "score", key: str = "product") -> list[Column]:
    """Sort expressions: rounded score descending with nulls last, then key ascending."""
    return [rounded_score(score).desc_nulls_last(), F.col(key).asc()]
