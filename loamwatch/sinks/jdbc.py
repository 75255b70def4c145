"""Warehouse tables in a SQL database.

Executors load a staging table in parallel; one transaction then copies the rows into the target.
Readers never see a partial batch, and task retries and batch replays do not create duplicates.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from loamwatch.schemas import BIGINT, BOOLEAN, DOUBLE, INT, TEXT, TIME
from loamwatch.sinks.base import BatchLoad, Output
from loamwatch.workspace import create_empty_df

_SQL_TYPES = {
    BIGINT: "BIGINT",
    BOOLEAN: "BOOLEAN",
    DOUBLE: "DOUBLE PRECISION",
    INT: "INTEGER",
    TIME: "TIMESTAMP",
}


@dataclass(frozen=True)
class JdbcStore:
    """A database that supports standard SQL. Its JDBC driver must be on the classpath.

    ``properties`` holds ``driver``, ``user`` and ``password``. ``text_type`` is the SQL type for
    string columns and must support comparisons. ``connections`` limits concurrent JDBC tasks.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_type: str = "TEXT"
    connections: int = 16

    def table(self, output: Output) -> "JdbcTable":
        """Return the table named after ``output``. It is created on first write."""
        return JdbcTable(self, output)

    def options(self, table: str) -> dict[str, object]:
        """Return the Spark JDBC read and write options for ``table``."""
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
            "preferTimestampNTZ": True,
            **self.properties,
        }

    def has_table(self, name: str) -> bool:
        """Return whether the table exists, accounting for the database's identifier casing."""
        connection = self._connect()
        try:
            metadata = connection.getMetaData()
            normalized_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                None, connection.getSchema(), normalized_name, None
            ).next()
        finally:
            connection.close()

    def transact(self, *statements: str) -> None:
        """Execute the statements in a single transaction, rolling back on failure."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self):
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # Make a driver loaded through --packages or --jars visible to DriverManager.
            jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.properties["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)


@dataclass(frozen=True)
class JdbcTable:
    """An output stored in a :class:`JdbcStore`. Concurrent writers are not supported."""

    store: JdbcStore
    output: Output

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only ``dates``, range-partitioning the read on the first key column."""
        spark = self.store.spark
        name = self.output.name
        first_key = self.output.key[0]
        if not self.store.has_table(name) or (dates is not None and not dates):
            return create_empty_df(spark, self.output.schema)
        options = self.store.options(name)
        bounds_sql = f'(SELECT MIN("{first_key}") AS low, MAX("{first_key}") AS high FROM {name}) t'
        low, high = spark.read.load(
            format="jdbc", **self.store.options(bounds_sql)
        ).first()
        predicates = _build_partition_predicates(
            f'"{first_key}"', low, high, self.store.connections
        )
        if dates:
            ts_column = f'"{self.output.dated_by}"'
            date_filter = f"{ts_column} BETWEEN '{min(dates)} 00:00:00' AND '{max(dates)} 23:59:59.999999'"
            predicates = [f"{predicate} AND {date_filter}" for predicate in predicates]
        properties = {key: str(value) for key, value in options.items()}
        df = spark.read.jdbc(
            self.store.url, name, predicates=predicates, properties=properties
        )
        df = self.output.conform(df)
        # The date range is pushed down manually above because not every Spark JDBC dialect can
        # render these timestamp literals.
        return (
            df.where(F.col(self.output.dated_by).cast("date").isin(*dates))
            if dates
            else df
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._load(rows, f"DELETE FROM {self.output.name}", self._insertion())

    def merge(self, rows: DataFrame, load: BatchLoad | None = None) -> None:
        """Upsert ``rows`` by key, which also makes replaying a load idempotent."""
        self._load(rows, self._removal(), self._insertion())

    def correct(self, rows: DataFrame, obsolete_rows: DataFrame | None = None) -> None:
        """Delete the keys in ``obsolete_rows``, then upsert ``rows``."""
        if obsolete_rows is not None:
            self._load(obsolete_rows, self._removal())
        self.merge(rows)

    @property
    def _staging(self) -> str:
        return f"{self.output.name}_staging"

    def _load(self, rows: DataFrame, *statements: str) -> None:
        writer = self.output.conform(rows).write.format("jdbc").mode("overwrite")
        writer.options(**self.store.options(self._staging)).save()
        if not self.store.has_table(self.output.name):
            self.store.transact(*self._definition())
        self.store.transact(*statements)

    def _removal(self) -> str:
        name = self.output.name
        schema = self.output.schema
        key_match = " AND ".join(
            self._matches(schema[column]) for column in self.output.key
        )
        return f"DELETE FROM {name} WHERE EXISTS (SELECT 1 FROM {self._staging} WHERE {key_match})"

    def _insertion(self) -> str:
        """Build a deduplicating INSERT, since a task retried after committing stages rows twice."""
        columns = self.output.columns
        names = ", ".join(f'"{column.name}"' for column in columns)
        select_exprs = [
            f'{self._staged(column)} AS "{column.name}"' for column in columns
        ]
        # Some databases ignore trailing spaces in string comparisons.
        select_exprs += [
            f'LENGTH({self._staged(column)}) AS "{column.name}_length"'
            for column in columns
            if column.dataType == TEXT and column.name in self.output.key
        ]
        dedup_sql = f"SELECT DISTINCT {', '.join(select_exprs)} FROM {self._staging}"
        return f"INSERT INTO {self.output.name} ({names}) SELECT {names} FROM ({dedup_sql}) staged"

    def _definition(self) -> list[str]:
        """Build the table DDL with a primary key, or an index if any key column is nullable."""
        name = self.output.name
        schema = self.output.schema
        column_defs = ", ".join(
            f'"{column.name}" {self._type(column)}{"" if column.nullable else " NOT NULL"}'
            for column in schema
        )
        key_columns = ", ".join(f'"{column}"' for column in self.output.key)
        if any(schema[column].nullable for column in self.output.key):
            index_ddl = f"CREATE INDEX {name}_key ON {name} ({key_columns})"
            return [f"CREATE TABLE {name} ({column_defs})", index_ddl]
        return [f"CREATE TABLE {name} ({column_defs}, PRIMARY KEY ({key_columns}))"]

    def _type(self, column: StructField) -> str:
        return (
            self.store.text_type
            if column.dataType == TEXT
            else _SQL_TYPES[column.dataType]
        )

    def _staged(self, column: StructField) -> str:
        return f'CAST({self._staging}."{column.name}" AS {self._type(column)})'

    def _matches(self, column: StructField) -> str:
        """Build the equality predicate for a key column, treating trailing spaces as significant.

        Only string key columns can be null, so only they need a null-safe comparison.
        """
        target = f'{self.output.name}."{column.name}"'
        source = self._staged(column)
        if column.dataType != TEXT:
            return f"{target} = {source}"
        exact_match = f"{target} = {source} AND LENGTH({target}) = LENGTH({source})"
        return f"({exact_match} OR {target} IS NULL AND {source} IS NULL)"


def _build_partition_predicates(
    column: str, low, high, num_partitions: int
) -> list[str]:
    """Split an ID or timestamp range into at most ``num_partitions`` JDBC partition predicates."""
    if low is None or low == high or num_partitions == 1:
        return ["1 = 1"]
    bounds = sorted(
        {low + (high - low) * i // num_partitions for i in range(1, num_partitions)}
    )
    literals = [
        str(bound) if isinstance(bound, int) else f"'{bound}'" for bound in bounds
    ]
    inner_ranges = [
        f"{column} >= {a} AND {column} < {b}" for a, b in zip(literals, literals[1:])
    ]
    return [f"{column} < {literals[0]}", *inner_ranges, f"{column} >= {literals[-1]}"]
