"""Document keys of the form ``<prefix><id>`` (for example ``listings:42``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.functions.text import any_of


def make_key(prefix: str, id_col: Column | str) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(F.lit(prefix), c.cast("string"))


def key_scope(keys: DataFrame, prefixes: Sequence[str], key: str = "key") -> DataFrame:
    """Keys starting with any prefix (case matters), with their numeric id:
    the text after the last ``:`` as ``bigint``, NULL if not an integer."""
    inside = any_of(F.col(key).startswith(p) for p in prefixes)
    return keys.where(inside).select(
        F.col(key), F.expr(f"try_cast(substring_index(`{key}`, ':', -1) AS BIGINT)").alias("id")
    )
