"""Columns that an operator carries along without using them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

USED = ("doc_id", "text")


def carried(docs: DataFrame, replaced: tuple[str, ...]) -> tuple[DataFrame, list[T.StructField], list[str]]:
    """The table without ``replaced`` columns and with plain names for those the operator doesn't use.

    Gives the renamed table, its fields, and the names to restore with ``toDF``.  Any name may
    thus occur in a table, also one with a dot or one that the operator uses itself.
    """
    kept = [f for f in docs.schema.fields if f.name not in replaced]
    fields = [T.StructField(f.name if f.name in USED else f"carried_{i}", f.dataType) for i, f in enumerate(kept)]
    quoted = ["`" + f.name.replace("`", "``") + "`" for f in kept]
    return docs.select(*quoted).toDF(*(f.name for f in fields)), fields, [f.name for f in kept]
