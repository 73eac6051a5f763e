"""Conforming a table to a target record schema from declarative rules, as one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def apply_mapping(df: DataFrame, target: StructType, rules: dict[str, Column] | None = None,
                  defaults: dict[str, object] | None = None) -> DataFrame:
    """Conform ``df`` to ``target``.

    For each target field, in order: an explicit rule (a rename such as ``F.col('description')``, a
    computed, many-to-one or nested-list expression; one source column may feed several targets), else
    a source column of the same name, else a default literal, else null. Every value is cast to the
    target type, so the result has exactly the target schema. No Python runs per row.
    """
    rules = rules or {}
    defaults = defaults or {}
    cols = []
    for field in target.fields:
        if field.name in rules:
            expr = rules[field.name]
        elif field.name in df.columns:
            expr = F.col(field.name)
        elif field.name in defaults:
            expr = F.lit(defaults[field.name])
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)
