"""External database tables for `Store(external=...)`. Connection details are always passed as arguments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickloom.operators import validation
from tickloom.session import checkpoint_dataframe
from tickloom.sources import tables
from tickloom.sources.tables import TableSpec

# Jobs validate these constraints before appending, so the database can safely enforce them.
_CONSTRAINTS = {
    tables.BAR_LOG: validation.BAR_CONSTRAINTS,
    tables.QUOTE_LOG: validation.QUOTE_CONSTRAINTS,
    tables.MULTI_QUOTE_LOG: validation.QUOTE_CONSTRAINTS,
    tables.PROFILE_LOG: validation.PROFILE_CONSTRAINTS,
}
_SQL_TYPES = {"double": "DOUBLE PRECISION", "int": "INTEGER"}
_NUM_READ_PARTITIONS = "16"


class JdbcTable:
    """An append-only table in a relational database, created on first use with its constraints and indexes.

    `options` are Spark JDBC options, such as `url`, `user` and `numPartitions`. `row_key` lists the columns
    that uniquely identify a row within a load. `text_type` is the database's unbounded text type.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        options: Mapping[str, str],
        row_key: Sequence[str] = ("id",),
        text_type: str = "TEXT",
    ) -> None:
        if spec.key:
            raise ValueError(f"{spec.name} is keyed, but JDBC tables only append")
        self._spark = spark
        self._spec = spec
        self._options = {"dbtable": spec.name, **options}
        self._identity = ["load_name", *row_key]
        self._text_type = text_type
        self._fields = StructType.fromDDL(f"{spec.columns}, load_name string")
        self._time = next(
            field.name
            for field in self._fields
            if field.dataType.typeName() in ("date", "timestamp")
        )

    def create(self) -> None:
        """Create the table if it does not exist, with one index on symbol and time and another on load name."""
        jvm = self._spark._jvm
        table = self._options["dbtable"]
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JdbcOptionsInWrite(jvm.PythonUtils.toScalaMap(self._options))
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._options["url"])
        quote = dialect.quoteIdentifier
        columns_ddl = ", ".join(
            f"{quote(field.name)} {self._declaration(field)}" for field in self._fields
        )
        statements = (
            f"CREATE TABLE {table} ({columns_ddl})",
            f"CREATE INDEX {self._spec.name}_by_symbol ON {table} ({quote('symbol')}, {quote(self._time)})",
            f"CREATE INDEX {self._spec.name}_by_load ON {table} ({quote('load_name')})",
        )
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            if not jdbc.JdbcUtils.tableExists(connection, options):
                connection.setAutoCommit(False)
                try:
                    for statement in statements:
                        connection.createStatement().execute(statement)
                    connection.commit()
                finally:
                    connection.rollback()

    def write(self, load_name: str, df: DataFrame) -> None:
        """Append only the load's missing rows. Tasks commit independently, so a rerun completes a partial write."""
        conformed_df = self._spec.conform(load_name, df)
        self.create()
        existing_df = self._scan().filter(F.col("load_name") == load_name)
        # Checkpoint first to avoid reading from the table while writing to it.
        missing_df = checkpoint_dataframe(
            conformed_df.join(existing_df, self._identity, "left_anti")
        )
        missing_df.write.format("jdbc").options(**self._options).mode("append").save()

    def read(self) -> DataFrame:
        """Read the table over parallel connections, partitioned by time range.

        Rows are deduplicated because a task lost just after committing inserts its rows again on retry.
        """
        bounds = (self._edge(agg_func) for agg_func in ("MIN", "MAX"))
        range_options = dict(
            zip(("lowerBound", "upperBound"), bounds, strict=True),
            partitionColumn=self._time,
        )
        read_options = (
            {"numPartitions": _NUM_READ_PARTITIONS, **range_options}
            if all(range_options.values())
            else {}
        )
        return self._scan(**read_options).dropDuplicates(self._identity)

    def _scan(self, **defaults: str) -> DataFrame:
        return (
            self._spark.read.format("jdbc").options(**defaults | self._options).load()
        )

    def _edge(self, agg_func: str) -> str | None:
        """Return the MIN or MAX of the time column, pushing the aggregation down to the database."""
        dialect = self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )
        query = f"(SELECT {agg_func}({dialect.quoteIdentifier(self._time)}) AS edge FROM {self._options['dbtable']}) t"
        bound_df = (
            self._spark.read.format("jdbc")
            .options(**self._options | {"dbtable": query})
            .load()
        )
        return bound_df.select(F.col("edge").cast("string")).first()[0]

    def _declaration(self, field: StructField) -> str:
        constraints = _CONSTRAINTS.get(self._spec, validation.Constraints())
        spark_type = field.dataType.simpleString()
        max_length = constraints.max_lengths.get(field.name)
        sql_types = _SQL_TYPES | {
            "string": f"VARCHAR({max_length})" if max_length else self._text_type
        }
        is_required = field.name in (
            *self._identity,
            *constraints.finite,
            *constraints.required,
        )
        return sql_types.get(spark_type, spark_type.upper()) + " NOT NULL" * is_required


class KeyedConnectorTable:
    """A keyed table in a database that natively upserts by primary key, such as Cassandra.

    The table must exist with the spec's columns and `load_name`, and the connector must be on the classpath.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        source_format: str,
        options: Mapping[str, str],
    ) -> None:
        self._spark = spark
        self._spec = spec
        self._format = source_format
        self._options = dict(options)

    def create(self) -> None:
        """Do nothing, since the primary key can only be declared in the database's native DDL."""

    def write(self, load_name: str, df: DataFrame) -> None:
        """Upsert the rows. Each key is written once, so task execution order does not matter."""
        self._spec.conform(load_name, df).write.format(self._format).options(
            **self._options
        ).mode("append").save()

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._spark.read.format(self._format).options(**self._options).load()
