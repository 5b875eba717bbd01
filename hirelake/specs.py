"""Table specifications and the error types the jobs raise.

A ``TableSpec`` carries what a relational schema would enforce: column types, the primary key,
unique text columns, length limits, foreign keys and the first id handed out when the table is
empty. Validation, id assignment, Avro schemas and readers are all derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str = "id"
    unique: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, str] = field(default_factory=dict)
    start_id: int = 1

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def insertable(self) -> list[str]:
        """Columns a caller supplies on insert: everything but the generated key."""
        return [c for c in self.column_names if c != self.key]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


# Longest text a name column may hold, in Unicode code points.
NAME_LIMIT = 255

DEPARTMENTS = TableSpec(
    name="departments",
    columns=(("id", T.LongType()), ("department", T.StringType())),
    unique=("department",),
    max_length={"department": NAME_LIMIT},
    start_id=13,
)

JOBS = TableSpec(
    name="jobs",
    columns=(("id", T.LongType()), ("job", T.StringType())),
    unique=("job",),
    max_length={"job": NAME_LIMIT},
    start_id=184,
)

HIRED_EMPLOYEES = TableSpec(
    name="hired_employees",
    columns=(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("hire_datetime", T.TimestampType()),
        ("department_id", T.LongType()),
        ("job_id", T.LongType()),
    ),
    max_length={"name": NAME_LIMIT},
    foreign_keys={"department_id": "departments", "job_id": "jobs"},
    start_id=2000,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)}

# Parents before children: the order in which loads and restores must write.
TABLE_ORDER = ("departments", "jobs", "hired_employees")

# The text column holding a dimension's name.
DIMENSION_NAME = {"departments": "department", "jobs": "job"}


class HireLakeError(Exception):
    """Base class of the errors raised by hirelake jobs."""


class UnknownTable(HireLakeError):
    """The job was asked to work on a table that is not one of the specified tables."""


class LoadAborted(HireLakeError):
    """A whole load, insert batch or restore was refused and nothing was written."""

    def __init__(self, reason: str, details: dict | None = None):
        super().__init__(reason)
        self.reason = reason
        self.details = details or {}


def spec_for(table: str) -> TableSpec:
    try:
        return SPECS[table]
    except KeyError:
        raise UnknownTable(f"unknown table {table!r}; expected one of {sorted(SPECS)}") from None
