"""SQL fragments for expressions that are repeated over every feature column.

Each ``Column`` method is a call into the JVM. On a wide table those calls add up to seconds of
planning, whereas one SQL string per column costs a single call.
"""

from __future__ import annotations


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return SQL for an exact double literal. A bare ``0.3`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def finite(expression: str) -> str:
    """Wrap a SQL expression so that non-finite values become null."""
    return f"if(abs({expression}) < double('inf'), {expression}, NULL)"
