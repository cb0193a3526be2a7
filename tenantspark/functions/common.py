"""Small column helpers shared by operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed "now" used by reports when the caller gives none: the end of the data's span.
DEFAULT_NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

SUM_MONEY = T.DecimalType(22, 2)


def ts_lit(value: dt.datetime | str | None) -> Column:
    """A timestamp literal; naive datetimes and ISO text are read as UTC."""
    if value is None:
        value = DEFAULT_NOW
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def money_sum(c: str | Column) -> Column:
    """Sum money exactly and type it as decimal(22,2)."""
    return F.sum(c).cast(SUM_MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(SUM_MONEY)


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero, through decimal so that .5 cases are exact."""
    return F.round(c.cast(T.DecimalType(38, 10)), places).cast(T.DoubleType())


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n.

    Sorting happens as a distributed take-ordered (each task keeps its own n best),
    so only n rows per task ever travel; numbering then runs on those n rows.
    """
    from pyspark.sql.window import Window
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per(df: DataFrame, key: str | list[str], k: int, order: list[Column],
              rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` is planned with a group limit before the shuffle, so a
    huge group sends at most k rows per task rather than all its rows.
    """
    from pyspark.sql.window import Window
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast("int")))
