"""SQL fragments for projections over hundreds of columns, which are slow to build with the Column API."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float) -> str:
    """Format ``value`` as a SQL double literal without loss of precision."""
    return f"double('{float(value)!r}')"


def finite_or_default(name: str, default: str) -> str:
    """Return SQL that casts the column to double, using ``default`` for null, NaN or infinite values."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('inf'), {value}, {default})"
