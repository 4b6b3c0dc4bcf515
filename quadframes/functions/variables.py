"""Schema conventions for variables in solution DataFrames.

Each variable is one column, and null means unbound. The column uses the cheapest sufficient
type: a string for a variable that can only be a resource, a term struct for one that can be any
term, and a native type for a computed number, timestamp or boolean. Columns whose names start with
an underscore are internal and are not variables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quadframes.functions.literals import encode
from quadframes.functions.terms import term

_OPTIONAL_METADATA_KEY = "may_be_unbound"


def variables(solutions: DataFrame) -> list[str]:
    """Return the variable names in column order."""
    return [name for name in solutions.columns if not name.startswith("_")]


def as_term(solutions: DataFrame, name: str) -> Column:
    """Return a variable as a term struct, regardless of its column type."""
    column = F.col(name)
    match solutions.schema[name].dataType:
        case StructType():
            return column
        case StringType():
            return F.when(column.isNotNull(), term(column))
        case native_type:
            return encode(column, native_type)


def optional_variable(value: Column, name: str) -> Column:
    """Alias a column and mark it as a possibly unbound variable, which joins must handle."""
    return value.alias(name, metadata={_OPTIONAL_METADATA_KEY: True})


def may_be_unbound(solutions: DataFrame, name: str) -> bool:
    """Check whether a variable was marked by ``optional_variable``."""
    return solutions.schema[name].metadata.get(_OPTIONAL_METADATA_KEY, False)


def align_variable_types(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Widen variables to term structs when their types differ across the DataFrames."""
    types_by_variable: dict[str, set[str]] = {}
    for df in dfs:
        for name in variables(df):
            types_by_variable.setdefault(name, set()).add(
                df.schema[name].dataType.simpleString()
            )

    def widen_column(df: DataFrame, name: str) -> Column:
        if len(types_by_variable.get(name, ())) < 2:
            return F.col(name)
        return as_term(df, name).alias(name, metadata=df.schema[name].metadata)

    if all(len(data_types) == 1 for data_types in types_by_variable.values()):
        return list(dfs)
    return [df.select(*(widen_column(df, name) for name in df.columns)) for df in dfs]
