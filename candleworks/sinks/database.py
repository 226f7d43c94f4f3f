"""JDBC database access. Bulk reads and writes use Spark's JDBC source; statements use one direct connection."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import date, datetime
from itertools import pairwise
from typing import Any

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from candleworks.runtime import is_local

MAX_CONNECTIONS = 8

_JDBC_BATCH_SIZE = "10000"


class DatabaseError(RuntimeError):
    """Raised when the database rejects a connection or a statement."""


class Transaction:
    """A JDBC transaction whose statements commit or roll back atomically."""

    def __init__(self, connection: Any) -> None:
        self._connection = connection

    def execute(self, statement: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._connection.createStatement().executeLargeUpdate(statement)

    def first_row(self, query: str) -> list[str | None] | None:
        """Return the first row of a query as strings, or None if the result is empty."""
        statement = self._connection.createStatement()
        statement.setMaxRows(1)
        rs = statement.executeQuery(query)
        try:
            return (
                [rs.getString(i + 1) for i in range(rs.getMetaData().getColumnCount())]
                if rs.next()
                else None
            )
        finally:
            rs.close()

    def count_rows(self, table: str) -> int:
        """Return the number of rows in a table."""
        return int(self.first_row(f"SELECT COUNT(*) FROM {table}")[0])

    def has_table(self, name: str) -> bool:
        """Return whether a table exists. `name` is unquoted and resolves to the connection's schema if unqualified."""
        metadata = self._connection.getMetaData()
        schema, _, table_name = (
            name.upper() if metadata.storesUpperCaseIdentifiers() else name
        ).rpartition(".")
        tables = metadata.getTables(
            None, schema or self._connection.getSchema(), table_name, None
        )
        try:
            return any(
                tables.getString("TABLE_NAME") == table_name
                for _ in iter(tables.next, False)
            )
        finally:
            tables.close()


class Database:
    """A JDBC database client. Connection details are held in memory only.

    `properties` are JDBC options such as `user` and `password`. At most `max_connections` tasks connect at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = MAX_CONNECTIONS,
    ) -> None:
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._max_connections = max_connections

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits at the end of the block, or rolls back if the block raises."""
        with self._database_errors():
            connection = self._connect()
            try:
                connection.setAutoCommit(False)
                yield Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
            finally:
                connection.close()

    def execute(self, statement: str) -> None:
        """Execute a statement in its own transaction."""
        with self.transaction() as transaction:
            transaction.execute(statement)

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows by column name from parallel tasks, each in its own transaction."""
        properties = {"batchsize": _JDBC_BATCH_SIZE, **self._properties}
        with self._database_errors():
            df.repartition(self._max_connections).write.jdbc(
                self._url, table, "append", properties
            )

    def read(self, table: str, split_column: str) -> DataFrame:
        """Read a table or aliased subquery in parallel, range-partitioned on a date or timestamp column."""
        with self.transaction() as transaction:
            min_value, max_value = transaction.first_row(
                f"SELECT MIN({split_column}), MAX({split_column}) FROM {table}"
            )
        predicates = _build_time_range_predicates(
            split_column, min_value, max_value, self._max_connections
        )
        properties = {
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
            **self._properties,
        }
        with self._database_errors():
            df = self.spark.read.jdbc(
                self._url, table, predicates=predicates, properties=properties
            )
        return df.toDF(*(name.lower() for name in df.columns))

    def _connect(self) -> Any:
        jvm = self.spark._jvm
        if "driver" in self._properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self._properties["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(self._properties)
        return jvm.java.sql.DriverManager.getConnection(self._url, properties)

    @contextmanager
    def _database_errors(self) -> Iterator[None]:
        """Re-raise SQL exceptions as `DatabaseError`, redacting the URL and password from the message."""
        try:
            yield
        except Py4JJavaError as error:
            cause, gateway = error.java_exception, self.spark.sparkContext._gateway
            while cause is not None and not is_instance_of(
                gateway, cause, "java.sql.SQLException"
            ):
                cause = cause.getCause()
            if cause is None:
                raise
            message = cause.toString()
            for secret in filter(None, [self._url, self._properties.get("password")]):
                message = message.replace(secret, "***")
            raise DatabaseError(message) from None


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit. Tasks can reach it only in local mode."""
    if not is_local(spark):
        raise ValueError(
            "executors cannot reach an embedded database; on a cluster, pass a Database with a JDBC URL"
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby reports a successful drop as an error.
        with suppress(DatabaseError), Database(spark, f"{url};drop=true").transaction():
            pass


def _build_time_range_predicates(
    column: str, min_value: str | None, max_value: str | None, n_ranges: int
) -> list[str]:
    """Build predicates that split a date or timestamp column into equal-width ranges. Each row matches exactly one."""
    if min_value == max_value or n_ranges == 1:
        return ["1 = 1"]
    start, end = map(
        (datetime if ":" in min_value else date).fromisoformat, (min_value, max_value)
    )
    bounds = sorted({start + (end - start) * i // n_ranges for i in range(1, n_ranges)})
    inner_predicates = (
        f"{column} >= '{low}' AND {column} < '{high}'" for low, high in pairwise(bounds)
    )
    return [
        f"{column} < '{bounds[0]}' OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= '{bounds[-1]}'",
    ]
