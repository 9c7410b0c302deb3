"""Input table schemas and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ARTICLE = "article"
INPROCEEDINGS = "inproceedings"
KINDS = (ARTICLE, INPROCEEDINGS)
VENUE_FIELD = {ARTICLE: "journal", INPROCEEDINGS: "booktitle"}


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has an incompatible type."""


def _build_struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TEXT = StringType()
_NUMBER = LongType()
_INSTANT = TimestampType()
_AUTHORS_TYPE = ArrayType(_TEXT)

SCHEMAS = {
    ARTICLE: _build_struct_type(
        _id=_TEXT,
        year=_TEXT,
        authors=_AUTHORS_TYPE,
        journal=_TEXT,
        title=_TEXT,
        page_range=_TEXT,
    ),
    INPROCEEDINGS: _build_struct_type(
        _id=_TEXT,
        year=_TEXT,
        authors=_AUTHORS_TYPE,
        booktitle=_TEXT,
        title=_TEXT,
        page_range=_TEXT,
    ),
    "paper_export": _build_struct_type(line_id=_NUMBER, kind=_TEXT, raw_line=_TEXT),
    "paper_feed": _build_struct_type(
        event_id=_NUMBER,
        op=_TEXT,
        kind=_TEXT,
        paper_id=_TEXT,
        changed_at=_INSTANT,
        logged_at=_INSTANT,
        doc=_build_struct_type(
            year=_TEXT,
            authors=_AUTHORS_TYPE,
            venue=_TEXT,
            title=_TEXT,
            page_range=_TEXT,
        ),
    ),
    "area_changes": _build_struct_type(
        change_id=_NUMBER,
        paper_id=_TEXT,
        new_area=_TEXT,
        curator_id=_NUMBER,
        changed_at=_INSTANT,
        logged_at=_INSTANT,
    ),
    "author_aliases": _build_struct_type(claim_id=_NUMBER, author=_TEXT, same_as=_TEXT),
    "venue_areas": _build_struct_type(venue=_TEXT, area=_TEXT, listed_on=DateType()),
}

# Columns unused by the standard reports; jobs that need them require them explicitly.
_OPTIONAL_COLUMNS = {"journal", "title", "page_range"}


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise `SchemaError` if `df` lacks any of `columns`; `description` names it in the message."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise SchemaError(
            f"{description} lacks the required column(s) {', '.join(missing)}"
        )


def check_schema(df: DataFrame, table: str, declared_schema: StructType) -> None:
    """Raise `SchemaError` if `df` is incompatible with the schema. Extra columns are allowed."""
    require_columns(
        df,
        (name for name in declared_schema.names if name not in _OPTIONAL_COLUMNS),
        table,
    )
    for field in df.schema:
        if field.name in declared_schema.names and not _is_type_compatible(
            field, declared_schema[field.name].dataType
        ):
            raise SchemaError(
                f"{table}.{field.name} is {field.dataType.simpleString()}, "
                f"not {declared_schema[field.name].dataType.simpleString()}"
            )


def _is_type_compatible(field: StructField, expected: DataType) -> bool:
    actual = field.dataType
    if field.name == "_id":
        return True
    if isinstance(actual, IntegralType):
        return field.name == "year" or isinstance(expected, IntegralType)
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        return all(
            f.name in actual.names and _is_type_compatible(actual[f.name], f.dataType)
            for f in expected
        )
    return actual.simpleString() == expected.simpleString()
