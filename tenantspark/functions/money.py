"""Money arithmetic with the platform's decimal(12,2) bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantspark.sources.tables import MONEY


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit_price as decimal(12,2); null when it does not fit in 12 digits."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q.cast("decimal(10,0)") * p).try_cast(MONEY)
