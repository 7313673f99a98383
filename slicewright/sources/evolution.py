"""Tables whose columns change over time: joining schemas and fitting rows to them.

Columns, and fields of structs at any depth, are matched by name, whatever the case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def widened(old: T.DataType, new: T.DataType) -> T.DataType:
    """The old type with the columns and fields that only the new one has, after its own.

    Everything that both have keeps its old type.
    """
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        given = {field.name.lower(): field for field in new}
        fields = [T.StructField(f.name, widened(f.dataType, given[f.name.lower()].dataType) if f.name.lower() in given else f.dataType) for f in old]
        known = {field.name.lower() for field in old}
        return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in new if f.name.lower() not in known])
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(widened(old.elementType, new.elementType))
    if isinstance(old, T.MapType) and isinstance(new, T.MapType):
        return T.MapType(old.keyType, widened(old.valueType, new.valueType))
    return old


def fitted(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows with the columns of ``schema``; what they lack is NULL.  Columns that it lacks go."""
    given = {field.name.lower(): field for field in rows.schema}
    return rows.select(*[_fit(F.col(f"`{given[f.name.lower()].name}`"), given[f.name.lower()].dataType, f.dataType).alias(f.name)
                         if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def _fit(value: Column, old: T.DataType, new: T.DataType) -> Column:
    """A value of one type as another; a NULL struct stays NULL, not a struct of NULLs."""
    if old == new:
        return value
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        given = {field.name.lower(): field for field in old}
        fields = [_fit(value.getField(given[f.name.lower()].name), given[f.name.lower()].dataType, f.dataType).alias(f.name)
                  if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name) for f in new]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return F.transform(value, lambda item: _fit(item, old.elementType, new.elementType))
    if isinstance(old, T.MapType) and isinstance(new, T.MapType) and old.keyType == new.keyType:
        return F.transform_values(value, lambda _, item: _fit(item, old.valueType, new.valueType))
    return value.cast(new)
