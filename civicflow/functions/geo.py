"""Validation of postal codes and coordinates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.schemas import COORDINATE

ZIP5 = r"\A[0-9]{5}\z"
PLAIN_DECIMAL = r"\A-?[0-9]+\.?[0-9]*\z"

# Bounding box of the city, bounds included.
LAT_RANGE = (Decimal("40.4"), Decimal("41.0"))
LON_RANGE = (Decimal("-74.3"), Decimal("-73.7"))


def validate_zip(col: Column) -> Column:
    """The value when it is exactly five ASCII digits, else NULL."""
    return F.when(col.rlike(ZIP5), col)


def _exact(text: Column) -> Column:
    """A decimal that compares with the bounds as the text does, however many digits it has.

    Digits after the 30th are replaced by a single 1 if any of them isn't zero.
    """
    return F.regexp_replace(text, r"(\.[0-9]{30})0*[1-9][0-9]*\z", "$11").try_cast("decimal(38,31)")


def valid_coordinates(lat_text: Column, lon_text: Column) -> Column:
    """True when both texts are plain decimals inside the bounding box."""
    lat, lon = _exact(lat_text), _exact(lon_text)
    return (
        lat_text.rlike(PLAIN_DECIMAL)
        & lon_text.rlike(PLAIN_DECIMAL)
        & lat.between(F.lit(LAT_RANGE[0]), F.lit(LAT_RANGE[1]))
        & lon.between(F.lit(LON_RANGE[0]), F.lit(LON_RANGE[1]))
    )


def coordinate(text: Column, valid: Column) -> Column:
    """The coordinate as DECIMAL(18,15) when the pair is valid, else NULL."""
    return F.when(valid, text.try_cast(COORDINATE))
