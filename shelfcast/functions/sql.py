"""Helpers for building columns from SQL templates.

Each step of a chained Column expression costs several calls into the JVM, which adds up to
seconds on a wide panel. Frequently built expressions are therefore written as SQL strings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql(template: str, *columns: str) -> Column:
    """Build an expression by substituting quoted column names for ``{0}``, ``{1}``, etc."""
    return F.expr(template.format(*map(quote, columns)))


def apply_template(template: str, columns: Iterable[str]) -> list[Column]:
    """Apply the template to each column, preserving the column names."""
    return [sql(template + " AS {0}", name) for name in columns]


def apply_template_as_struct(template: str, columns: Iterable[str]) -> Column:
    """Apply the template to each column and return a struct with matching field names."""
    fields = ((template + " AS {0}").format(quote(name)) for name in columns)
    return F.expr(f"struct({', '.join(fields)})")


def apply_template_as_array(template: str, columns: Iterable[str]) -> Column:
    """Apply the template to each column and return the results as an array."""
    return F.expr(
        f"array({', '.join(template.format(quote(name)) for name in columns)})"
    )


def rewrite(rows: DataFrame, template: str, columns: Iterable[str]) -> DataFrame:
    """Replace each of ``columns`` with the template applied to it, keeping the other columns."""
    templates = dict.fromkeys(rows.columns, "{0}") | dict.fromkeys(
        columns, template + " AS {0}"
    )
    return rows.selectExpr(
        *(col_template.format(quote(name)) for name, col_template in templates.items())
    )
