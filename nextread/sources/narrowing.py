"""Downcast integer columns to the smallest type that fits their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import IntegralType, StructField

from nextread.functions.arrays import explode_records
from nextread.session import checkpoint

# Maximum value of each integer type narrower than bigint.
_INTEGER_TYPE_MAX_VALUES = {
    "tinyint": 2**7 - 1,
    "smallint": 2**15 - 1,
    "int": 2**31 - 1,
}


def _smallest_integer_type(field: StructField) -> Column:
    min_value = F.min(field.name)
    max_value = F.max(field.name)
    type_expr = when(min_value.isNull(), field.dataType.simpleString())
    for type_name, type_max in _INTEGER_TYPE_MAX_VALUES.items():
        type_expr = type_expr.when(
            (min_value >= -type_max) & (max_value < type_max), type_name
        )
    return type_expr.otherwise("bigint")


def downcast_integers(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the DataFrame with its integer columns downcast, and a report with one row per integer column.

    A narrower type is chosen only if the column's minimum and maximum lie strictly inside its range.
    """
    report = checkpoint(
        df.agg(
            explode_records(
                {
                    "column_name": field.name,
                    "min_value": F.min(field.name).cast("long"),
                    "max_value": F.max(field.name).cast("long"),
                    "narrow_type": _smallest_integer_type(field),
                }
                for field in df.schema
                if isinstance(field.dataType, IntegralType)
            )
        )
    )
    casts = {
        row.column_name: col(row.column_name).cast(row.narrow_type)
        for row in report.collect()
    }
    return df.withColumns(casts), report
