"""Short stand-ins for whole movement rows, so that comparisons shuffle little."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackside.schemas import MOVEMENT_COLUMNS


def row_digest(empty_is_null: bool = False) -> Column:
    """128 bits that stand for the values of the 29 movement columns, as two hashes.

    NULL differs from every value, unless an empty string is to equal it.
    """
    values, nulls = [], F.lit(0)
    for place, (name, dtype) in enumerate(MOVEMENT_COLUMNS):
        if empty_is_null and isinstance(dtype, T.StringType):
            values.append(F.coalesce(F.col(name), F.lit("")))
        else:
            values.append(F.col(name))
            nulls = nulls.bitwiseOR(F.when(F.isnull(name), F.lit(1 << place)).otherwise(F.lit(0)))
    # Hashes pass over NULLs, so where they are is hashed too, as one number.
    values.append(nulls)
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
