"""JDBC access to a relational database. Executors read and write rows; the Spark driver issues SQL statements."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillworks.workspace import is_local_mode

SETTINGS_PREFIX = "spark.tillworks.jdbc."


@dataclass(frozen=True)
class Dialect:
    """Database-specific rules for string comparison and length."""

    # A plain "=" ignores trailing spaces in standard SQL, and is also case-insensitive in MySQL.
    same_text: str = "{0} || '.' = {1} || '.'"
    # Derby measures VARCHAR length in UTF-16 code units, and one character may take two.
    units_per_character: int = 1


_MYSQL = Dialect(same_text="CAST({0} AS BINARY) = CAST({1} AS BINARY)")
_DIALECTS = {
    "derby": Dialect(units_per_character=2),
    "mariadb": _MYSQL,
    "mysql": _MYSQL,
}


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``properties`` holds connection properties such as ``user`` and ``password``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database at ``spark.tillworks.jdbc.url``, or None if it is not set.

        Other settings with the same prefix become connection properties.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, settings.pop("url"), settings) if "url" in settings else None

    @classmethod
    def in_memory(cls, spark: SparkSession, name: str = "tillworks") -> Database:
        """Return an embedded Derby database for testing. It opens no port and is visible only to this process."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{name};create=true")

    @property
    def dialect(self) -> Dialect:
        return _DIALECTS.get(self.url.split(":")[1], Dialect())

    def read(self, table: str) -> DataFrame:
        """Read a table and lowercase its column names."""
        df = self.spark.read.jdbc(self.url, table, properties=dict(self.properties))
        return df.toDF(*(column.lower() for column in df.columns))

    def append(self, rows: DataFrame, table: str) -> None:
        """Insert rows from parallel tasks. Task retries may insert duplicates."""
        writer = rows.write.option("numPartitions", self.max_connections)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as cursor:
            for statement in statements:
                cursor.executeUpdate(statement)

    def has_rows(self, query: str) -> bool:
        """Return whether the query produces any rows."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as cursor:
            return cursor.executeQuery(query).next()

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the connection's current schema."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                table = table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                table = table.lower()
            result_set = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), table, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
            return False

    def create_table_if_absent(self, table: str, columns: Mapping[str, str]) -> None:
        """Create the table if it does not exist. ``columns`` maps column names to SQL types."""
        if not self.has_table(table):
            column_defs = ", ".join(
                f"{name} {sql_type}" for name, sql_type in columns.items()
            )
            self.execute(f"CREATE TABLE {table} ({column_defs})")

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
