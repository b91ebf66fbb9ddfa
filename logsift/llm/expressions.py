"""Small building blocks for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Optimizer rules may inline a plain column into the lambda that uses it, which
    would compute it again for every array element.  A lambda variable stays bound.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
