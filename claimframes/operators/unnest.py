"""Flattening nested DataFrames by one level or along a path, and JSON documents along a path of arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unnest_level(df: DataFrame, column: str, outer: bool = True, keep: list[str] | None = None) -> DataFrame:
    """One row per element of an array column, with the fields of a struct as columns of their own.

    A row whose array is null or empty stays with nulls, or vanishes if not ``outer``. Of the other
    columns all stay, or those in ``keep``. A field whose name another column has already is named
    ``<column>_<field>``. Plain elements keep the column's name.
    """
    kind = df.schema[column].dataType
    names = [name for name in df.columns if name != column and (keep is None or name in keep)]
    others = [F.col(f"`{name}`") for name in names]
    rows = df
    if isinstance(kind, T.ArrayType):
        explode = F.explode_outer if outer else F.explode
        rows, kind = df.select(*others, explode(f"`{column}`").alias(column)), kind.elementType
    if not isinstance(kind, T.StructType):
        return rows.select(*others, f"`{column}`")
    taken, fields = {name.lower() for name in names}, []
    for field in kind.fieldNames():
        name = field
        while name.lower() in taken:
            name = f"{column}_{name}"
        taken.add(name.lower())
        fields.append(F.col(f"`{column}`").getField(field).alias(name))
    return rows.select(*others, *fields)


def unnest_path(df: DataFrame, path: list[str], outer: bool = True) -> DataFrame:
    """The DataFrame flattened column by column, each named as the level before left it."""
    for column in path:
        df = unnest_level(df, column, outer)
    return df


def _path_schema(arrays: list[str], fields: dict[str, tuple[str, str]]) -> T.StructType:
    """A schema that holds the arrays in each other, with the fields asked for and nothing else."""
    inner: list[T.StructField] = []
    for array in reversed(arrays):
        here = dict.fromkeys(field for level, field in fields.values() if level == array)
        element = T.StructType([*[T.StructField(field, T.StringType()) for field in here], *inner])
        # An element needs one field at least to be read as an object.
        inner = [T.StructField(array, T.ArrayType(element if element.fields else T.StructType([T.StructField("_", T.StringType())])))]
    return T.StructType(inner)


def unnest_json(docs: DataFrame, text: str, arrays: list[str], fields: dict[str, tuple[str, str]], outer: bool = True) -> DataFrame:
    """JSON texts flattened down a path of nested arrays, outermost first.

    Each step looks for the next array in the element just reached and gives one row for each of
    its elements; a row whose next array is missing, null or empty stays as it is, or vanishes if
    not ``outer``. ``fields`` names the columns to keep: name -> (array, field of its elements), as text.
    ``positions`` counts the elements reached from 0, outermost first. Columns of ``docs`` other than the
    text stay. Documents are parsed once, and only for what the path needs.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name != text]
    rows = docs.select(*others, F.from_json(F.col(text), _path_schema(arrays, fields)).alias("_at"), F.array().cast("array<int>").alias("positions"))
    kept: list[Column] = []
    for array in arrays:
        explode = F.posexplode_outer if outer else F.posexplode
        rows = rows.select(*others, *kept, "positions", explode(F.col("_at").getField(array)).alias("_i", "_at"))
        new = {name: field for name, (level, field) in fields.items() if level == array}
        rows = rows.select(*others, *kept, *[F.col("_at").getField(field).alias(name) for name, field in new.items()],
                           F.when(F.col("_i").isNull(), F.col("positions")).otherwise(F.concat("positions", F.array("_i"))).alias("positions"), "_at")
        kept += [F.col(f"`{name}`") for name in new]
    return rows.select(*others, "positions", *[F.col(f"`{name}`") for name in fields])
