"""Weather bands used as dashboard slicers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.config import (
    PRECIPITATION_BANDS,
    PRECIPITATION_FALLBACK,
    TEMPERATURE_BANDS,
    TEMPERATURE_FALLBACK,
)


def temperature_band(temp_max: Column, null_label: str | None = TEMPERATURE_FALLBACK) -> Column:
    """Band of the daily maximum; first lower bound (inclusive) reached wins.

    A missing maximum gets ``null_label``, by default the coldest band as the
    dashboard slicers expect; pass another label (or None) to keep it apart.
    """
    expr = F.when(temp_max.isNull(), F.lit(null_label))
    for bound, label in TEMPERATURE_BANDS:
        expr = expr.when(temp_max >= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(TEMPERATURE_FALLBACK))


def precipitation_band(precip: Column, null_label: str | None = PRECIPITATION_FALLBACK) -> Column:
    """Band of the daily rainfall; bounds are strict.  Missing rainfall gets ``null_label`` (Dry)."""
    expr = F.when(precip.isNull(), F.lit(null_label))
    for bound, label in PRECIPITATION_BANDS:
        expr = expr.when(precip > F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(PRECIPITATION_FALLBACK))
