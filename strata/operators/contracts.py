"""Column contracts: check the column set, then cast and reorder to the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ContractError(ValueError):
    """Raised when a DataFrame does not carry the columns its contract declares."""


def enforce_schema(df: DataFrame, schema: StructType | str, strict: bool = True) -> DataFrame:
    """Cast and reorder ``df`` to ``schema``.

    Names are compared case-sensitively. A missing column always raises; an extra column
    raises when ``strict`` and is dropped otherwise. Casts are ``try_cast`` so a value that
    does not fit becomes NULL in any ANSI mode. Declared nullability is documentation only.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    expected = [f.name for f in schema.fields]
    missing = [c for c in expected if c not in df.columns]
    extra = [c for c in df.columns if c not in expected]
    if missing or (strict and extra):
        raise ContractError(f"columns missing {missing}, unexpected {extra if strict else []}")
    return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
