"""Arrow functions that turn each text of a column into a value."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def per_text(build: Callable[[], Callable[[str | None], Any]], returns: DataType) -> Callable[[Column], Column]:
    """A column function applying ``build()`` to every text.

    ``build`` runs once per task, on the executor, so tables and automata are made
    there and never shipped.  One Arrow batch of texts is in memory at a time.
    """
    arrow_type = to_arrow_type(returns)

    @arrow_udf(returnType=returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = build()
        for texts in batches:
            yield pa.array([work(text.as_py()) for text in texts], type=arrow_type)

    return apply
