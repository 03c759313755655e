"""Column expressions for the trades table.

Trades have no side column. The side is a case-sensitive substring of ``event_type``, which also contains
the ticker, so ``sell_zbuy`` matches both sides and ``transfer_ABC`` matches neither.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

Side = Literal["buy", "sell"]
UnitPrice = Literal["ratio", "quoted"]

SIDES: tuple[Side, Side] = ("buy", "sell")


def is_side(side: Side) -> Column:
    """Check whether the trade matches the given side."""
    return F.col("event_type").contains(side)


def has_side() -> Column:
    """Check whether the trade matches at least one side."""
    return is_side("buy") | is_side("sell")


def explode_sides() -> Column:
    """Explode a trade into one row per matching side."""
    return F.explode(
        F.when(is_side("buy") & is_side("sell"), F.lit(list(SIDES)))
        .when(is_side("buy"), F.lit(["buy"]))
        .when(is_side("sell"), F.lit(["sell"]))
    )


def shares(side: Side) -> Column:
    """Return the trade's quantity, or 0 if it is null or the trade does not match ``side``.

    The result is a long so that negating it cannot overflow.
    """
    return F.coalesce(F.when(is_side(side), F.col("quantity").cast("long")), F.lit(0))


def net_shares() -> Column:
    """Return the trade's net position change: shares bought minus shares sold."""
    return shares("buy") - shares("sell")


def price_per_stock(unit_price: UnitPrice = "ratio") -> Column:
    """Return the "price per stock" metric used in the reports.

    The established definition, ``ratio``, divides ``price`` by ``quantity`` even though ``price`` is already
    per share, and is null for a quantity of zero. ``quoted`` returns ``price`` unchanged.
    """
    if unit_price == "ratio":
        return F.try_divide("price", "quantity")
    if unit_price == "quoted":
        return F.col("price")
    raise ValueError(f"unit_price must be 'ratio' or 'quoted', not {unit_price!r}")
