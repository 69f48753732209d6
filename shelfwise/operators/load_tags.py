"""Tags that tell incremental tables when a row was loaded and by what it is known.

Tagged raw rows keep their tags through staging, enrichment and facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAD, KEYLESS = "_load", "_keyless"


def utc_day(instant: Column) -> Column:
    """The calendar day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def tag_loads(raw: DataFrame, loaded_at: str, keys: Mapping[str, str], business_columns: Sequence[str]) -> DataFrame:
    """Raw rows with the day of their load and, where a part of the key is missing, a digest of the
    business columns: such a row is known only by its whole content.

    ``keys`` gives each key column and the type that staging converts it to."""
    missing = reduce(or_, (F.col(c).cast(t).isNull() for c, t in keys.items()))
    content = F.sha2(F.to_json(F.struct(*business_columns), {"ignoreNullFields": "false"}), 256)
    return raw.withColumns({LOAD: utc_day(F.col(loaded_at)), KEYLESS: F.when(missing, content)})


def tags_of(rows: DataFrame) -> list[str]:
    return [c for c in (LOAD, KEYLESS) if c in rows.columns]
