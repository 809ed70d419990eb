"""JDBC access to the relational database that serves gold tables to dashboards.

Executors load a staging table in parallel. A single transaction then upserts its rows into the
target table, or swaps it in once it has the target's primary key and index. Readers therefore
never see a partially loaded table, and writes are idempotent under task retries. The database's
JDBC driver jar must be on Spark's classpath.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime
from itertools import accumulate, pairwise
from threading import RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.operators.frames import conform_to_schema
from orelake.operators.quality import HasColumns, NoNulls, UniqueKey, enforce
from orelake.schemas import TIME, Columns


@dataclass(frozen=True)
class ConnectionConfig:
    """JDBC connection settings. Credentials go in `properties`, which is excluded from repr."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_prefix: str = ""
    max_connections: int = 8
    batch_rows: int = 10_000


def build_sql_server_url(host: str, database: str, port: int = 1433) -> str:
    """Build a SQL Server JDBC URL that requires encryption and certificate validation."""
    return (
        f"jdbc:sqlserver://{host}:{port};databaseName={database};"
        "encrypt=true;trustServerCertificate=false;loginTimeout=30"
    )


@dataclass(frozen=True)
class ServingTable:
    """Definition of a serving table with a primary key.

    max_characters: the maximum length of each bounded string column.
    optional: the nullable columns.
    ranked_by: the column that dashboards sort by; it gets a descending index.
    split_by: a date column used to partition reads across JDBC connections.
    """

    name: str
    columns: Columns
    key: str
    max_characters: Mapping[str, int] = field(default_factory=dict)
    optional: Sequence[str] = ()
    ranked_by: str | None = None
    split_by: str | None = None

    def key_violation(self) -> Column:
        """Return each row's key constraint violation: 'null_key', 'too_long', or null if valid."""
        violation = F.when(F.isnull(self.key), "null_key")
        if self.key not in self.max_characters:
            return violation
        return violation.when(
            F.length(self.key) > self.max_characters[self.key], "too_long"
        )


@dataclass(frozen=True)
class _Dialect:
    text: str
    long_text: str
    time: str
    length: str
    computed: str
    swap: Sequence[str]
    locks_its_catalog: bool


_DIALECTS = {
    "derby": _Dialect(
        text="VARCHAR({})",
        long_text="CLOB",
        time="TIMESTAMP",
        length="LENGTH({})",
        computed="INT NOT NULL GENERATED ALWAYS AS ({})",
        swap=("DROP TABLE {table}", "RENAME TABLE {shadow} TO {table}"),
        locks_its_catalog=True,
    ),
    "sqlserver": _Dialect(
        text="NVARCHAR({}) COLLATE Latin1_General_100_BIN2",
        long_text="NVARCHAR(MAX)",
        time="DATETIME2",
        length="DATALENGTH({})",
        computed="AS {} PERSISTED NOT NULL",
        swap=(
            "TRUNCATE TABLE {table}",
            "ALTER TABLE {shadow} SWITCH TO {table}",
            "DROP TABLE {shadow}",
        ),
        locks_its_catalog=False,
    ),
}

_locks_by_url: dict[str, RLock] = {}
_idle_embedded_urls: list[str] = []


class ServingStore:
    """Reads and writes a serving database: SQL Server, or Derby for local development."""

    def __init__(self, spark: SparkSession, config: ConnectionConfig):
        dialect_name = config.url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in _DIALECTS:
            raise ValueError(
                f"Unsupported database {dialect_name!r}; use one of {list(_DIALECTS)}"
            )
        self.spark = spark
        self.connection = config
        self.created_tables: list[str] = []
        self._dialect = _DIALECTS[dialect_name]
        self._database_lock = _locks_by_url.setdefault(config.url, RLock())

    def definition(self, table: ServingTable) -> list[str]:
        """Return the DDL statements that create `table` and its indexes."""
        name = self._name(table)
        return [
            self._creation(table, name, table.columns),
            *self._indexing(table, name),
        ]

    def replace(self, table: ServingTable, rows: DataFrame) -> int:
        """Overwrite `table` with `rows` and return the new row count."""
        row_count = self._prepare(table, rows)
        with self._staged(table, rows, table.columns) as staging_table:
            if self._row_count(staging_table) == row_count:
                self._swap_in(table, staging_table)
            else:
                with self._scratch_table(table, table.columns) as deduplicated_table:
                    self.execute(self._copy(table, staging_table, deduplicated_table))
                    self._swap_in(table, deduplicated_table)
        return row_count

    def upsert(
        self, table: ServingTable, rows: DataFrame, removed: DataFrame | None = None
    ) -> int:
        """Upsert `rows` by key, and delete any keys in `removed` that are not in `rows`."""
        row_count = self._prepare(table, rows)
        keys_df = rows.select(table.key)
        if removed is not None:
            keys_df = keys_df.union(removed.select(table.key))
        name, key = self._name(table), table.key
        join_condition = f"k.{key} = {name}.{key}"
        if self._key_length(table):
            length_sql = self._dialect.length.format
            join_condition += (
                f" AND {length_sql(f'k.{key}')} = {length_sql(f'{name}.{key}')}"
            )
        with (
            self._staged(table, rows, table.columns) as staging_table,
            self._staged(table, keys_df, {key: table.columns[key]}) as keys_table,
        ):
            # Without an index, the database may scan all staged keys for every target row.
            self.execute(f"CREATE INDEX {keys_table}_key ON {keys_table} ({key})")
            predicate = f"EXISTS (SELECT 1 FROM {keys_table} k WHERE {join_condition})"
            self.execute(
                f"DELETE FROM {name} WHERE {predicate}",
                self._copy(table, staging_table, name),
            )
        return row_count

    def insert_record(self, table: ServingTable, record: Mapping[str, object]) -> None:
        """Insert one row, such as a run log entry, without starting a Spark job."""
        self._create_if_missing(table)
        values = {
            name: record[name] for name in table.columns if record[name] is not None
        }
        placeholders = ", ".join("?" * len(values))
        sql = f"INSERT INTO {self._name(table)} ({', '.join(values)}) VALUES ({placeholders})"
        with (
            self._transaction() as conn,
            closing(conn.prepareStatement(sql)) as statement,
        ):
            for index, value in enumerate(values.values(), 1):
                statement.setObject(
                    index, str(value) if isinstance(value, datetime) else value
                )
            statement.executeUpdate()

    def read(self, table: ServingTable) -> DataFrame:
        """Read `table` into a DataFrame."""
        properties = {**self.connection.properties, "preferTimestampNTZ": "true"}
        predicates = self._even_ranges(table) if table.split_by else None
        df = self.spark.read.jdbc(
            self.connection.url,
            self._name(table),
            predicates=predicates,
            properties=properties,
        )
        return conform_to_schema(df, table.columns)

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._transaction() as conn:
            _execute(conn, statements)

    def _name(self, table: ServingTable) -> str:
        return self.connection.table_prefix + table.name

    @staticmethod
    def _key_length(table: ServingTable) -> list[str]:
        """Return the length column a string key needs, as SQL equality ignores trailing spaces."""
        return ["key_length"] if table.columns[table.key] == "string" else []

    def _column_list(self, table: ServingTable, columns: Columns) -> str:
        dialect = self._dialect
        definitions = []
        for name, data_type in columns.items():
            sql_type = {"string": dialect.long_text, TIME: dialect.time}.get(
                data_type, data_type
            )
            if name in table.max_characters:
                # The database measures length in UTF-16 code units, up to two per character.
                sql_type = dialect.text.format(2 * table.max_characters[name])
            definitions.append(
                f"{name} {sql_type}{'' if name in table.optional else ' NOT NULL'}"
            )
        key_length_ddl = dialect.computed.format(dialect.length.format(table.key))
        definitions += [f"{name} {key_length_ddl}" for name in self._key_length(table)]
        return ", ".join(definitions)

    def _prepare(self, table: ServingTable, rows: DataFrame) -> int:
        required_columns = [
            name for name in table.columns if name not in table.optional
        ]
        checks = [
            HasColumns(table.columns),
            NoNulls(required_columns),
            UniqueKey([table.key]),
        ]
        row_count = enforce(rows, checks, f"serving table {table.name}")
        self._create_if_missing(table)
        return row_count

    def _creation(self, table: ServingTable, name: str, columns: Columns) -> str:
        return f"CREATE TABLE {name} ({self._column_list(table, columns)})"

    def _indexing(self, table: ServingTable, name: str) -> list[str]:
        primary_key = ", ".join([table.key, *self._key_length(table)])
        statements = [f"ALTER TABLE {name} ADD PRIMARY KEY ({primary_key})"]
        if table.ranked_by:
            statements.append(
                f"CREATE INDEX {name}_ranking ON {name} ({table.ranked_by} DESC)"
            )
        return statements

    def _exists(self, name: str) -> bool:
        with self._transaction() as conn:
            metadata = conn.getMetaData()
            identifier = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            with closing(
                metadata.getTables(None, conn.getSchema(), identifier, None)
            ) as result:
                return result.next()

    def _create_if_missing(self, table: ServingTable) -> None:
        with self._database_lock:
            if not self._exists(self._name(table)):
                self.execute(*self.definition(table))
                self.created_tables.append(self._name(table))

    @contextmanager
    def _scratch_table(self, table: ServingTable, columns: Columns) -> Iterator[str]:
        """Create an unindexed scratch table and drop it on exit, unless it was swapped in."""
        name = f"{self._name(table)}_{uuid4().hex[:12]}"
        self.execute(self._creation(table, name, columns))
        try:
            yield name
        finally:
            if self._exists(name):
                self.execute(f"DROP TABLE {name}")

    @contextmanager
    def _staged(
        self, table: ServingTable, rows: DataFrame, columns: Columns
    ) -> Iterator[str]:
        with self._scratch_table(table, columns) as name:
            writer = conform_to_schema(rows, columns).write.options(
                batchsize=self.connection.batch_rows,
                numPartitions=self.connection.max_connections,
            )
            writer.jdbc(
                self.connection.url, name, "append", dict(self.connection.properties)
            )
            yield name

    def _swap_in(self, table: ServingTable, staging_table: str) -> None:
        self.execute(*self._indexing(table, staging_table))
        table_names = {"table": self._name(table), "shadow": staging_table}
        self.execute(
            *[statement.format(**table_names) for statement in self._dialect.swap]
        )

    def _row_count(self, name: str) -> int:
        with self._transaction() as conn, closing(conn.createStatement()) as statement:
            result = statement.executeQuery(
                f"SELECT SUM(CAST(1 AS BIGINT)) FROM {name}"
            )
            result.next()
            return result.getLong(1)

    @staticmethod
    def _copy(table: ServingTable, staging_table: str, target_table: str) -> str:
        """Build an INSERT that copies staged rows, removing duplicates caused by task retries."""
        column_list = ", ".join(table.columns)
        distinct_query = f"SELECT DISTINCT * FROM {staging_table}"
        return f"INSERT INTO {target_table} ({column_list}) SELECT {column_list} FROM ({distinct_query}) s"

    def _even_ranges(self, table: ServingTable) -> list[str] | None:
        """Build range predicates on the `split_by` date for roughly equal-sized JDBC partitions."""
        column = table.split_by
        daily_counts_query = (
            f"SELECT {column}, COUNT(*) FROM {self._name(table)} WHERE {column} IS NOT NULL"
            f" GROUP BY {column} ORDER BY {column}"
        )
        counts = {}
        with self._transaction() as conn, closing(conn.createStatement()) as statement:
            result = statement.executeQuery(daily_counts_query)
            while result.next():
                counts[result.getString(1)] = result.getLong(2)
        partition_size = sum(counts.values()) // self.connection.max_connections + 1
        end_dates = {
            total // partition_size: day
            for day, total in zip(counts, accumulate(counts.values()))
        }
        bounds = list(end_dates.values())[:-1]
        if not bounds:
            return None
        middle = [
            f"{column} > '{low}' AND {column} <= '{high}'"
            for low, high in pairwise(bounds)
        ]
        first = f"{column} <= '{bounds[0]}' OR {column} IS NULL"
        last = f"{column} > '{bounds[-1]}'"
        return [first, *middle, last]

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self.spark._jvm
        properties = getattr(jvm, "java.util.Properties")()
        for name, value in self.connection.properties.items():
            properties.setProperty(name, value)
        driver_manager = getattr(jvm, "java.sql.DriverManager")
        # Catalog locks can deadlock concurrent statements, even on different tables.
        lock = self._database_lock if self._dialect.locks_its_catalog else nullcontext()
        with (
            lock,
            closing(
                driver_manager.getConnection(self.connection.url, properties)
            ) as conn,
        ):
            conn.setAutoCommit(False)
            try:
                yield conn
            except BaseException:
                conn.rollback()
                raise
            conn.commit()


def _execute(conn, statements: Sequence[str]) -> None:
    with closing(conn.createStatement()) as statement:
        for sql in statements:
            statement.executeUpdate(sql)


@contextmanager
def temporary_store(
    spark: SparkSession, url: str | None = None
) -> Iterator[ServingStore]:
    """Yield a store with a unique table prefix, and drop its tables on exit.

    Without a `url`, this uses an in-memory Derby database in the driver JVM, which tasks can only
    access in local mode.
    """
    with nullcontext(url) if url else _embedded_database(spark) as url:
        store = ServingStore(
            spark, ConnectionConfig(url, table_prefix=f"t{uuid4().hex[:12]}_")
        )
        try:
            yield store
        finally:
            store.execute(*[f"DROP TABLE {name}" for name in store.created_tables])


@contextmanager
def _embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of an in-memory Derby database for exclusive use. Reuses idle databases."""
    system = getattr(spark._jvm, "java.lang.System")
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    try:
        url = _idle_embedded_urls.pop()
    except IndexError:
        url = f"jdbc:derby:memory:orelake{uuid4().hex};create=true"
    yield url
    _idle_embedded_urls.append(url)
