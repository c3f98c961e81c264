"""Helpers for building SQL expression strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def alias_exprs(**expressions: str) -> list[str]:
    """Convert ``name="expression"`` pairs to ``selectExpr`` arguments, preserving order."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def alias_columns(**expressions: str) -> list[Column]:
    """Like :func:`alias_exprs`, but return ``Column`` objects for ``groupBy`` and ``agg``."""
    return [F.expr(expression) for expression in alias_exprs(**expressions)]


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    clauses = [
        f"PARTITION BY {', '.join(partition_by)}" if partition_by else "",
        f"ORDER BY {order_by}" if order_by else "",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
