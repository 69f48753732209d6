"""Comparison helpers for the tests."""

import datetime
import decimal
import math


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (datetime.date, datetime.datetime)):
        return str(value)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def as_multiset(rows):
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    normalized = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(normalized, key=lambda r: tuple((v is None, str(v)) for v in r))


def rows_of(df):
    return as_multiset(tuple(r) for r in df.collect())
