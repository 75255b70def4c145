"""What all kinds of storage have in common: declared outputs, loads and the table interface."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from loamwatch.functions.times import from_instant


class IntegrityError(Exception):
    """A table would be, or is, inconsistent."""


@dataclass(frozen=True)
class Output:
    """A table or a kind of message.

    ``key`` identifies a row; nulls in it match each other. ``dated_by`` names the time whose date
    partitions the files. Rows of a ``revised`` output can be replaced by later versions. A
    ``rebuilt`` output may get rows from a rebuild before its stream delivers their final versions.
    An output with a ``topic`` can be published.
    """

    name: str
    columns: list[StructField]
    key: tuple[str, ...]
    dated_by: str | None = None
    revised: bool = False
    rebuilt: bool = False
    topic: str | None = None

    @property
    def schema(self) -> StructType:
        """The declared columns."""
        return StructType(self.columns)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Exactly the declared columns of ``rows``, with instants as stored times."""
        instants = {
            field.name for field in rows.schema if field.dataType == TimestampType()
        }
        times = {name: from_instant(F.col(name)) for name in instants}
        return rows.withColumns(times).to(self.schema.toNullable())


class BatchLoad(NamedTuple):
    """One micro-batch of one streaming query. A replayed batch is the same load again."""

    query_id: str
    number: int

    def __str__(self) -> str:
        return f"{self.query_id}-{self.number}"


class Table(Protocol):
    """The stored rows of an :class:`Output`."""

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """The current rows, or those of some dates; none if the table was never written."""

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content."""

    def merge(self, rows: DataFrame, load: BatchLoad | None = None) -> None:
        """Add ``rows``; in a revised or rebuilt output they replace the rows with their keys.

        Merging the same rows as the same ``load`` again changes nothing.
        """

    def correct(self, rows: DataFrame, obsolete: DataFrame | None = None) -> None:
        """In a rebuilt output, remove the keys of ``obsolete`` and then upsert ``rows``."""


class Store(Protocol):
    """A lake or a warehouse."""

    def table(self, output: Output) -> Table:
        """The table that holds an output."""
