"""A warehouse of Parquet tables under one root folder, registered in the Spark catalog by layer."""

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starhouse.folders import (
    list_entry_names,
    folder_exists,
    make_folder,
    qualify_path,
    get_size_bytes,
    write_file,
)
from starhouse.functions.text import Matching
from starhouse.scratch import create_scoped_folder
from starhouse.session import tune_partitions_for_size, with_default_settings
from starhouse.warehouse.tables import (
    BATCH_ID_COLUMN,
    BRONZE,
    LOAD_TIME_COLUMN,
    SILVER,
    Layer,
    Table,
)

# An unpartitioned table stores its files in a Hive-style partition folder named after this column
# and the first slot. Successive editions (versions) of a publication alternate between the slots.
_STATE = "dwh_state"
_SLOTS = ("current", "alternate")


class Warehouse:
    """Manage tables stored at ``<root>/<layer>/<table>`` and named ``<prefix><layer>.<table>``.

    A table is created with its declared schema on first use. The tables are external, so a
    session without a persistent catalog can still read data written by earlier sessions. A write
    becomes visible when its Spark job commits. Each table must have one writer at a time.

    ``matching`` controls how the silver load and the gold views compare codes and string keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        matching: Matching = Matching.EXACT,
    ) -> None:
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                f"a prefix has lower-case letters, digits and _ only, not {prefix!r}"
            )
        self.spark = with_default_settings(spark)
        self.root = qualify_path(spark, root)
        self.prefix = prefix
        self.matching = matching
        self._registered: set[str] = set()
        self._registering = Lock()

    @classmethod
    def temporary(
        cls, spark: SparkSession, matching: Matching = Matching.EXACT
    ) -> "Warehouse":
        """Create an empty warehouse that lives for the scratch scope, or else the application."""
        return cls(
            spark,
            create_scoped_folder(spark, "warehouse"),
            f"run{uuid4().hex[:12]}_",
            matching,
        )

    def name_of(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view."""
        return f"{self.prefix}{layer}.{name}"

    def create_layer(self, layer: str) -> None:
        """Create a layer's schema. Raise ``ValueError`` if it belongs to another warehouse."""
        schema = f"{self.prefix}{layer}"
        comment = f"{layer} layer of the warehouse at {self.root}"
        if schema in self._registered:
            return
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT {_quote_sql_literal(comment)}"
            f" LOCATION {_quote_sql_literal(f'{self.root}/{layer}')}"
        )
        if self.spark.catalog.getDatabase(schema).description != comment:
            raise ValueError(
                f"the schema {schema} is in use elsewhere; choose another prefix"
            )
        self._registered.add(schema)

    def create(self, table: Table) -> str:
        """Register a table in the catalog if needed, and return its qualified name."""
        name = self.name_of(table.layer, table.name)
        with self._registering:
            if name not in self._registered:
                self.create_layer(table.layer)
                if not self.spark.catalog.tableExists(name):
                    self._register(table, name)
                tune_partitions_for_size(
                    self.spark, get_size_bytes(self.spark, self._location(table))
                )
                self._registered.add(name)
            if table.publication:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_sql_literal(self._location(table))}"
                )
        return name

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in storage, from this or an earlier session."""
        return folder_exists(self.spark, self._location(table))

    def read(self, table: Table) -> DataFrame:
        """Refresh and read the table. Call this again after writing to it."""
        name = self.create(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def bronze(self) -> Layer:
        """Return the stored bronze tables."""
        return Layer(lambda name: self.read(BRONZE[name]))

    def silver(self) -> Layer:
        """Return the stored silver tables, without the load timestamp column."""
        return Layer(
            lambda name: self.read(SILVER[name]).drop(LOAD_TIME_COLUMN), self.matching
        )

    def partitions(self, table: Table) -> list[str]:
        """Return the partition values registered in the catalog, as strings."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.create(table)}"
        ).collect()
        return [row.partition.partition("=")[2] for row in partition_rows]

    def batch_numbers(self, table: Table) -> list[int]:
        """Return the batch IDs of a batch-partitioned table, oldest first."""
        return sorted(map(int, self.partitions(table)))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        self._insert(table, df, overwrite=False)

    def append_record(self, table: Table, record: Mapping[str, object]) -> None:
        """Append one record directly to a JSON table, without a Spark job. Thread-safe."""
        self.create(table)
        path = f"{self._location(table)}/{uuid4().hex}.json"
        write_file(self.spark, path, json.dumps(record).encode())
        self.spark.catalog.refreshTable(self.name_of(table.layer, table.name))

    @contextmanager
    def next_edition(
        self, tables: Sequence[Table]
    ) -> Iterator[Callable[[Table, DataFrame], DataFrame]]:
        """Atomically replace all ``tables`` of a publication if the block exits without an error.

        Yields a function that stages a table's new data in the inactive slot and reads it back.
        Creating one empty marker folder then commits all the tables. The old data is retained
        for in-flight queries until the following edition overwrites it.
        """

        def stage_table(table: Table, df: DataFrame) -> DataFrame:
            staging_path = self._location(table, editions_ahead=1)
            _conform_to_schema(df, table).write.parquet(staging_path, mode="overwrite")
            return self.spark.read.schema(table.schema).parquet(staging_path)

        self.create_layer(tables[0].layer)
        yield stage_table
        make_folder(
            self.spark, f"{self._editions(tables[0])}/{self._edition(tables[0]) + 1}"
        )
        for table in tables:
            self.create(table)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table and return the number of rows written.

        The old data stays readable until the write completes, and is preserved if it fails.
        """
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        if table.partition_by:
            self.replace_partitions(table, observed_df, self.partitions(table))
        else:
            self._swap_in(table, observed_df)
            if not observation.get["rows"]:
                self._insert(table, self._no_rows(table), overwrite=True)
        return observation.get["rows"]

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[object]
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop the rest of ``partitions``.

        ``df`` may be derived from the table itself.
        """
        observation = Observation()
        partition_values = F.collect_set(
            F.col(table.partition_by).cast("string")
        ).alias("values")
        self._insert(table, df.observe(observation, partition_values), overwrite=True)
        for value in map(str, partitions):
            if value not in observation.get["values"]:
                self.drop_partition(table, value)

    def write_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as one batch of a batch-partitioned table. The write is idempotent."""
        self._insert(
            table, df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id)), overwrite=True
        )

    def add_batch(self, table: Table, df: DataFrame) -> None:
        """Write ``df`` as the table's next batch. It may be derived from the table itself."""
        self.write_batch(table, df, max(self.batch_numbers(table), default=0) + 1)

    def drop_partition(self, table: Table, value: object) -> None:
        """Truncate one partition and drop it from the catalog."""
        name = self.create(table)
        partition_spec = f"{table.partition_by} = {_quote_sql_literal(str(value))}"
        self.spark.sql(
            f"INSERT OVERWRITE {name} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
            nothing=self._no_rows(table).drop(table.partition_by),
        )
        self.spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition_spec})"
        )

    def drop(self, table: Table) -> None:
        """Truncate a table and drop it from the catalog."""
        if self.holds(table):
            self.replace(table, self._no_rows(table))
            if table.publication:
                staging_path = self._location(table, editions_ahead=1)
                self._no_rows(table).write.parquet(staging_path, mode="overwrite")
            name = self.name_of(table.layer, table.name)
            self.spark.sql(f"DROP TABLE {name}")
            self._registered.discard(name)

    def objects(self, layer: str) -> dict[str, str]:
        """Map each object name in a layer to 'table' or 'view', including any created elsewhere."""
        self.create_layer(layer)
        return {
            entry.name: "view" if entry.tableType == "VIEW" else "table"
            for entry in self.spark.catalog.listTables(f"{self.prefix}{layer}")
            if not entry.isTemporary
        }

    def described(self, layer: str, name: str) -> Table:
        """Build a ``Table`` from catalog metadata, even if the table was created elsewhere."""
        columns = self.spark.catalog.listColumns(self.name_of(layer, f"`{name}`"))
        partition_by = columns[-1].name if columns[-1].isPartition else None
        return Table(
            layer, name, {col.name: col.dataType for col in columns}, partition_by
        )

    def unregister(self, layer: str, name: str, object_type: str) -> None:
        """Drop one of a layer's ``objects`` from the catalog. Only managed tables lose data."""
        self.spark.sql(f"DROP {object_type} {self.name_of(layer, f'`{name}`')}")
        self._registered.discard(self.name_of(layer, name))

    def _register(self, table: Table, name: str) -> None:
        location = self._location(table)
        is_new = not self.holds(table)
        make_folder(self.spark, location)
        # The column default also sets the load timestamp for hand-written INSERT statements.
        load_time_ddl = f"{LOAD_TIME_COLUMN} timestamp"
        columns_ddl = table.schema.replace(
            load_time_ddl, f"{load_time_ddl} DEFAULT current_timestamp()"
        )
        statement = f"CREATE TABLE {name} ({columns_ddl}) USING {table.file_format}"
        statement += f" LOCATION {_quote_sql_literal(location)}"
        if table.partition_by:
            statement += " OPTIONS (partitionOverwriteMode 'dynamic')"
            statement += f" PARTITIONED BY ({table.partition_by})"
        self.spark.sql(statement)
        if table.partition_by and not is_new:
            self.spark.catalog.recoverPartitions(name)

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        name = self.create(table)
        _conform_to_schema(df, table).write.insertInto(name, overwrite=overwrite)
        # A streaming query writes through its own session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(name)

    def _swap_in(self, table: Table, df: DataFrame) -> None:
        """Replace an unpartitioned table via dynamic partition overwrite, unless ``df`` is empty.

        Spark truncates a table before overwriting it, but replaces a partition only on commit.
        """
        name = self.create(table)
        writer = (
            _conform_to_schema(df, table)
            .withColumn(_STATE, F.lit(self._slot(table)))
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").save(
            self._folder(table), table.file_format, mode="overwrite", partitionBy=_STATE
        )
        self.spark.catalog.refreshTable(name)
        tune_partitions_for_size(
            self.spark, get_size_bytes(self.spark, self._location(table))
        )

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = (f"NULL AS {name}" for name in table.columns)
        return _conform_to_schema(self.spark.range(0).selectExpr(*null_exprs), table)

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _location(self, table: Table, editions_ahead: int = 0) -> str:
        if table.partition_by:
            return self._folder(table)
        return f"{self._folder(table)}/{_STATE}={self._slot(table, editions_ahead)}"

    def _slot(self, table: Table, editions_ahead: int = 0) -> str:
        return _SLOTS[
            (self._edition(table) + editions_ahead) % 2 if table.publication else 0
        ]

    def _editions(self, table: Table) -> str:
        return f"{self.root}/editions/{table.publication}"

    def _edition(self, table: Table) -> int:
        return max(
            map(int, list_entry_names(self.spark, self._editions(table))), default=0
        )


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table schema, adding the load timestamp if needed."""
    if LOAD_TIME_COLUMN in table.columns and LOAD_TIME_COLUMN not in df.columns:
        df = df.withColumn(LOAD_TIME_COLUMN, F.current_timestamp())
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
    )


def _quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
