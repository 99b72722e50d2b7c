"""Label and score expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.config import LABELS, NEUTRAL_THRESHOLD


_NUMBER = (r"^[\x00-\x20]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
           r"|(?i:nan|inf|infinity))[\x00-\x20]*$")


def score_as_float(col: Column) -> Column:
    """Score text as a 32-bit float, null when it does not read as a number.

    Surrounding blanks, exponent form and the NaN/infinity words are
    accepted; type suffixes and hexadecimal forms, which a plain cast would
    take, are not. Rounding to float makes ``1.00000001`` exactly 1.
    """
    return F.when(col.rlike(_NUMBER), col.try_cast("float"))


def is_valid_label(col: Column, labels=LABELS) -> Column:
    """Exactly one of the labels: no trimming, no case folding."""
    return F.coalesce(col.isin(list(labels)), F.lit(False))


def neutralize(label: Column, score: Column, threshold: float = NEUTRAL_THRESHOLD) -> Column:
    """Neutral when the confidence is strictly below the threshold.

    The comparison is in double precision, so 0.94 keeps its label. A null
    score keeps the label as it is.
    """
    return F.when(score.cast("double") < F.lit(float(threshold)), F.lit("Neutral")).otherwise(label)
