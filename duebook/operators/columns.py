"""Column projection and casting to conform DataFrames to a declared schema."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, IntegralType

from duebook.functions import ColumnOrName, to_column
from duebook.functions.text import parse_integer, clean
from duebook.schemas import TEXT, Field, Table


def project_columns(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select, order and rename columns using a mapping of output names to source columns or expressions."""
    if all(isinstance(source, str) for source in columns.values()):
        return df.selectExpr(
            *(f"{source} AS {name}" for name, source in columns.items())
        )
    return df.select(*map(to_column, columns.values())).toDF(*columns)


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if field.dataType == TEXT]


def conform_schema(
    df: DataFrame, table: Table, by_position: bool = False, clean_text: bool = True
) -> DataFrame:
    """Select and cast exactly the columns declared by ``table``, cleaning text unless ``clean_text`` is false.

    Columns are matched by case-insensitive name or by position. Undeclared columns are dropped. Missing
    columns and values that cannot be cast become null.
    """
    if by_position:
        names = table.columns[: len(df.columns)]
        df = project_columns(
            df, {name: df[position] for position, name in enumerate(names)}
        )
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    return df.select(
        *(
            _conform_column(field, source_types.get(field.name), clean_text)
            for field in table.fields
        )
    )


@cache
def _conform_column(field: Field, found: DataType | None, clean_text: bool) -> Column:
    typed_col = _cast_column(field, found)
    return (clean(typed_col) if clean_text and field.type == TEXT else typed_col).alias(
        field.name
    )


def _cast_column(field: Field, found: DataType | None) -> Column:
    if found == field.type:
        return expr(field.name)
    if found is None:
        return expr(f"CAST(NULL AS {field.type.simpleString()})")
    if found == TEXT and isinstance(field.type, IntegralType):
        return parse_integer(field.name, field.type.simpleString())
    return expr(f"try_cast({field.name} AS {field.type.simpleString()})")


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer prune the joins and unions that use it."""
    return spark.createDataFrame([], table.schema).limit(0)
