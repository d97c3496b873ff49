"""Read and write the star schema over JDBC, with primary and foreign keys enforced by the database."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.operators.joins import prefilter_by_ids
from tillhouse.operators.star import Star
from tillhouse.schemas import DIMENSIONS, FACT_SALES, REVENUE_TYPE, STAR_TABLES, Layout
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import is_single_process

# Concurrent read or write tasks per table. Callers can override this to suit the database's capacity.
DEFAULT_CONNECTIONS = 4

# Unbounded Unicode text type for each SQL dialect; others fall back to the standard CLOB.
_TEXT_TYPES = {
    "mariadb": "LONGTEXT CHARACTER SET utf8mb4",
    "mysql": "LONGTEXT CHARACTER SET utf8mb4",
    "postgresql": "TEXT",
    "sqlserver": "NVARCHAR(MAX)",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties (including credentials) and a connection limit."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    def connect(self, spark: SparkSession):
        """Open a raw JDBC connection for statements that Spark's reader and writer can't execute."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(
            self.url,
            FACT_SALES.name,
            spark._jvm.PythonUtils.toScalaMap(dict(self.properties)),
        )
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return closing(dialect.createConnectionFactory(options).apply(-1))

    def read(self, spark: SparkSession, table: str, **options: object) -> DataFrame:
        reader = spark.read.format("jdbc").options(
            url=self.url, dbtable=table, fetchsize=10_000
        )
        return reader.options(**self.properties).options(**options).load()

    def read_ranges(
        self, spark: SparkSession, spec: Layout, min_id: int, max_id: int
    ) -> DataFrame:
        """Read a whole table in parallel, using ``min_id`` and ``max_id`` as the partition bounds."""
        partition_options = {
            "partitionColumn": spec.key[0],
            "lowerBound": min_id,
            "upperBound": max_id,
        }
        return self.read(
            spark, spec.name, numPartitions=self.connections, **partition_options
        )


@contextmanager
def embedded_database(
    spark: SparkSession, connections: int = DEFAULT_CONNECTIONS
) -> Iterator[Database]:
    """Create an in-memory Derby database for trial loads and drop it on exit. No server is needed."""
    if not is_single_process(spark):
        raise RuntimeError(
            "executors can't reach an in-process database; pass a JDBC address"
        )
    # Errors already surface as exceptions, so disable Derby's log file in the working directory.
    system_properties = spark._jvm.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    system_properties.putIfAbsent("derby.storage.pageCacheSize", "32000")
    url = f"jdbc:derby:memory:star{uuid.uuid4().hex}"
    with Database(f"{url};create=true").connect(spark):
        pass
    try:
        yield Database(url, connections=connections)
    finally:
        try:
            Database(f"{url};drop=true").connect(spark)
        except Py4JJavaError as error:
            dropped = error.java_exception.getSQLState() == "08006"
            if not dropped:
                raise


def open_database(
    spark: SparkSession,
    url: str | None,
    properties: Mapping[str, str] | None,
    connections: int,
) -> AbstractContextManager[Database]:
    """Return a context manager for the database at ``url``, defaulting to an `embedded_database`."""
    if url:
        return nullcontext(Database(url, properties or {}, connections))
    return embedded_database(spark, connections)


def create_table_sql(spec: Layout, url: str) -> str:
    text_type = _TEXT_TYPES.get(url.split(":")[1], "CLOB")
    definitions = [
        f"{name} {text_type if dtype == 'string' else dtype.upper()}"
        + (" NOT NULL" if name in spec.key else "")
        for name, dtype in spec.types.items()
    ]
    definitions.append(f"PRIMARY KEY ({', '.join(spec.key)})")
    if spec is FACT_SALES:
        definitions += [
            f"FOREIGN KEY ({dimension.key[0]}) REFERENCES {dimension.name} ({dimension.key[0]})"
            for dimension in DIMENSIONS
        ]
    return f"CREATE TABLE {spec.name} ({', '.join(definitions)})"


def create_tables(spark: SparkSession, database: Database) -> None:
    """Create any of the six star schema tables that don't exist yet."""
    with database.connect(spark) as connection:
        result_set = connection.getMetaData().getTables(
            connection.getCatalog(), connection.getSchema(), "%", None
        )
        existing_tables = set()
        while result_set.next():
            existing_tables.add(result_set.getString("TABLE_NAME").lower())
        with closing(connection.createStatement()) as statement:
            for spec in STAR_TABLES:
                if spec.name not in existing_tables:
                    statement.executeUpdate(create_table_sql(spec, database.url))


def write_star_jdbc(
    star: Star, database: Database, fact_key: Sequence[str] = FACT_SALES.key
) -> None:
    """Insert rows whose keys aren't in the database yet, loading dimensions before the fact table."""
    spark = star.sales.sparkSession
    create_tables(spark, database)
    map_concurrently(
        spark,
        lambda spec: _insert_absent(star[spec], spec, spec.key, database),
        DIMENSIONS,
    )
    _insert_absent(star.sales, FACT_SALES, fact_key, database)


def read_star(spark: SparkSession, database: Database) -> Star:
    """Read the star schema for reporting. Each table is read in parallel, partitioned by id range."""

    def read_table(spec: Layout) -> DataFrame:
        id_column = spec.key[0]
        bounds_query = f"(SELECT MIN({id_column}) AS low, MAX({id_column}) AS high FROM {spec.name}) ids"
        min_id, max_id = database.read(spark, bounds_query).first()
        df = database.read_ranges(spark, spec, min_id or 0, max_id or 0)
        return df.select(*(col(name).cast(dtype) for name, dtype in spec.types.items()))

    return Star(read_table)


def _insert_absent(
    df: DataFrame, spec: Layout, key: Sequence[str], database: Database
) -> None:
    """Insert rows with new keys, using one database transaction per task.

    A task that is lost just after its commit hits a duplicate key error when Spark retries it. So
    after a failure the anti join is recomputed and the write retried. The error is re-raised if the
    failed attempt made no progress.
    """
    spark, key = df.sparkSession, list(key)
    df = df.selectExpr(*spec.columns)
    min_id, max_id, pending_count = df.agg(
        F.min(key[0]), F.max(key[0]), count("*")
    ).first()
    while pending_count:
        existing_df = database.read_ranges(spark, spec, min_id, max_id)
        existing_keys = existing_df.select(*key).filter(
            col(key[0]).between(min_id, max_id)
        )
        if spec is FACT_SALES:
            # Without this filter, one late-arriving order would fetch the keys of all later orders.
            existing_keys = prefilter_by_ids(existing_keys, df, key[0])
        new_df = df.join(existing_keys, key, "left_anti")
        sorted_df = new_df.repartition(database.connections, *key).sortWithinPartitions(
            *key
        )
        try:
            sorted_df.write.options(batchsize=10_000).jdbc(
                database.url, spec.name, "append", dict(database.properties)
            )
            return
        except Py4JJavaError:
            previous_count, pending_count = pending_count, new_df.count()
            if pending_count >= previous_count:
                raise


def summarize(spark: SparkSession, database: Database) -> DataFrame:
    """Return each table's row count and id range, plus fact revenue, aggregated in the database."""
    queries = []
    for spec in STAR_TABLES:
        decimal_sum = f"SUM(CAST(total_sale AS {REVENUE_TYPE}))"
        revenue = f"COALESCE({decimal_sum}, 0)" if spec is FACT_SALES else "NULL"
        queries.append(f"""SELECT '{spec.name}' AS table_name, COUNT(*) AS row_count,
                       MIN({spec.key[0]}) AS min_id, MAX({spec.key[0]}) AS max_id,
                       CAST({revenue} AS {REVENUE_TYPE}) AS revenue
                FROM {spec.name}""")
    return database.read(spark, f"({' UNION ALL '.join(queries)}) totals").selectExpr(
        "trim(table_name) AS table_name",
        *(f"bigint({name}) AS {name}" for name in ("row_count", "min_id", "max_id")),
        f"CAST(revenue AS {REVENUE_TYPE}) AS revenue",
    )
