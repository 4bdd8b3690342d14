"""Schemas and constraints for the ten library tables and their two change feeds."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lendlake.policy import AUTHOR_ROLES, GENRES

_SPARK_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "decimal": DecimalType(10, 2),
    "date": DateType(),
    "time": StringType(),
    "timestamp": TimestampNTZType(),
    "text": StringType(),
}


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, `parent` is the referenced table."""

    name: str
    kind: str
    required: bool = True
    is_key: bool = False
    max_length: int | None = None
    parent: str | None = None
    allowed: tuple[str, ...] = ()

    @property
    def data_type(self) -> DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    """A table's name and its columns, in import payload order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str | None:
        return next((field.name for field in self.fields if field.is_key), None)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


def _table(name: str, *fields: Field) -> Table:
    return Table(name, fields)


def _primary_key(name: str) -> Field:
    return Field(name, "bigint", is_key=True)


def _foreign_key(name: str, parent: str) -> Field:
    return Field(name, "bigint", required=False, parent=parent)


_PERSON_FIELDS = (
    Field("name", "text", max_length=50),
    Field("surname", "text", max_length=50),
    Field("date_of_birth", "date"),
)
_GENDER_FIELD = Field("gender", "text", required=False, max_length=1)

COUNTRIES = _table(
    "countries",
    _primary_key("country_id"),
    Field("name", "text", max_length=70),
    Field("population", "int"),
    Field("average_salary", "decimal"),
)
AUTHORS = _table(
    "authors",
    _primary_key("author_id"),
    *_PERSON_FIELDS,
    _foreign_key("country_id", "countries"),
    _GENDER_FIELD
)
BOOKS = _table(
    "books",
    _primary_key("book_id"),
    Field("title", "text", max_length=150),
    Field("release_date", "date"),
    Field("book_type", "text", required=False, max_length=50, allowed=GENRES),
)
BOOK_AUTHORS = _table(
    "book_authors",
    _primary_key("book_author_id"),
    _foreign_key("book_id", "books"),
    _foreign_key("author_id", "authors"),
    Field("authorship_type", "text", max_length=20, allowed=AUTHOR_ROLES),
)
LIBRARIES = _table(
    "libraries",
    _primary_key("library_id"),
    Field("name", "text", max_length=100),
    Field("opening_hour", "time"),
    Field("closing_hour", "time"),
)
EMPLOYEES = _table(
    "employees",
    _primary_key("employee_id"),
    _foreign_key("library_id", "libraries"),
    *_PERSON_FIELDS,
    _GENDER_FIELD
)
COPIES = _table(
    "copies",
    _primary_key("copy_id"),
    _foreign_key("book_id", "books"),
    _foreign_key("library_id", "libraries"),
)
USERS = _table("users", _primary_key("user_id"), *_PERSON_FIELDS, _GENDER_FIELD)
LOANS = _table(
    "loans",
    _primary_key("loan_id"),
    _foreign_key("library_id", "libraries"),
    _foreign_key("user_id", "users"),
    Field("loan_date", "date"),
    Field("due_date", "date", required=False),
    Field("returned_date", "date", required=False),
)
LINKS = _table(
    "loans_copies", _foreign_key("loan_id", "loans"), _foreign_key("copy_id", "copies")
)

DESK_REQUESTS = _table(
    "desk_requests",
    Field("seq", "bigint"),
    Field("kind", "text"),
    Field("requested_at", "timestamp"),
    Field("library_id", "bigint", required=False),
    Field("user_id", "bigint", required=False),
    Field("copy_id", "bigint", required=False),
    Field("loan_id", "bigint", required=False),
    Field("days", "int", required=False),
)
IMPORT_LINES = _table(
    "import_lines",
    _primary_key("line_id"),
    Field("batch_no", "int"),
    Field("target_table", "text"),
    Field("change_kind", "text"),
    Field("changed_at", "timestamp"),
    Field("payload", "text", required=False),
)

CARD_USES = _table(
    "card_uses",
    _primary_key("use_id"),
    Field("user_id", "bigint", required=False),
    Field("library_id", "bigint", required=False),
    Field("copy_id", "bigint", required=False),
    Field("used_at", "timestamp"),
)
CARD_CHECKS = _table(
    "card_checks",
    _primary_key("check_id"),
    Field("user_id", "bigint", required=False),
    Field("checked_on", "date"),
    Field("outcome", "text", required=False),
)

# In dependency order: each table comes after the tables it references.
STORED_TABLES = {
    table.name: table
    for table in (
        COUNTRIES,
        AUTHORS,
        BOOKS,
        BOOK_AUTHORS,
        LIBRARIES,
        EMPLOYEES,
        COPIES,
        USERS,
        LOANS,
        LINKS,
    )
}
FEEDS = {table.name: table for table in (DESK_REQUESTS, IMPORT_LINES)}
ALL_TABLES = STORED_TABLES | FEEDS
# Optional tables, present only in library networks with reading rooms.
CARD_TABLES = {table.name: table for table in (CARD_USES, CARD_CHECKS)}
KNOWN_TABLES = ALL_TABLES | CARD_TABLES
