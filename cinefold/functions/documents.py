"""Column expressions for film documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinefold.functions.arrays import matching_labels
from cinefold.schemas import CONTENT_COLUMNS, DOCUMENT, ROLE_LISTS, SEARCH_FIELDS


def is_array_column(column: str) -> bool:
    """Return whether a document column is an array."""
    return isinstance(DOCUMENT[column].dataType, ArrayType)


def is_displayed_role(role_col: str = "role") -> Column:
    """Return whether credits with this role are included in documents. The result is never null."""
    return F.coalesce(F.col(role_col).isin(*ROLE_LISTS), F.lit(False))


def names_of(people: Column) -> Column:
    """Extract names from a person array, preserving order and duplicates. Return an empty array for null input."""
    return F.coalesce(people["name"], F.array())


def field_values(name: str) -> Column:
    """Return a search field's values as an array, wrapping a scalar in a single-element array."""
    field = SEARCH_FIELDS[name]
    if field.member:
        return F.col(field.column)[field.member]
    return (
        F.col(field.column) if is_array_column(field.column) else F.array(field.column)
    )


def differing_fields(left: Column, right: Column, *, ignore_order: bool) -> Column:
    """Return the sorted names of the fields that differ between two document structs, using null-safe equality."""

    def normalize(document: Column, column: str) -> Column:
        return (
            F.sort_array(document[column])
            if ignore_order and is_array_column(column)
            else document[column]
        )

    return matching_labels(
        (column, ~normalize(left, column).eqNullSafe(normalize(right, column)))
        for column in sorted(CONTENT_COLUMNS)
    )
