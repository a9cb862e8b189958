"""Append-only and keyed tables stored as directories of Parquet loads, plus a quarantine for rejected rows.

Upserts are merge-on-read: only the incoming rows are written, and reads keep the latest write per key. `compact`
merges loads so that readers have less to list and deduplicate, and records the loads it covers in a manifest.
All other loads stay readable, so jobs can keep writing during compaction.

Tables that grow over time are partitioned by month or day. Daily tables receive streaming micro-batches, so to
avoid creating many small files, their loads are written unpartitioned and are partitioned during compaction.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.validation import get_rejected_rows
from tickloom.session import configure
from tickloom.sources.files import Folder
from tickloom.sources.loads import Load, LoadFolder
from tickloom.sources.tables import (
    CORE_TABLES,
    ORIGIN_COLUMNS,
    QUARANTINE,
    Table,
    TableSpec,
)

_METADATA_FILE = "_table.json"
_COMPACTED_PREFIX = "compacted."
# Files are sorted by the key, or else by whichever of these columns exist, so Parquet statistics allow data skipping.
_LOG_SORT_COLUMNS = ("symbol", "ts", "bar_date", "window_start", "response_id")
_FILE_BYTES = 64 << 20
_SMALL_WRITE_TASKS = 8


class _Compaction(NamedTuple):
    """A compaction manifest: `covers` lists the compacted load directories; `pieces` hold their rows and all older ones."""

    generation: int
    covers: list[str]
    pieces: list[str]


class ParquetTable:
    """An append-only or keyed Parquet table. A *piece* is a whole load or one partition of a compacted load."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spec = spec
        self._loads = LoadFolder(spark, path)

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._loads.folder.create_file(
            _METADATA_FILE, json.dumps(asdict(self.spec), indent=2).encode()
        )

    def load_names(self) -> list[str]:
        """Return the names of all loads ever committed, excluding compactions, oldest first."""
        return [
            load.name
            for load in self._loads.history()
            if not load.name.startswith(_COMPACTED_PREFIX)
        ]

    def has(self, load: str) -> bool:
        """Return whether the load has been committed."""
        return self._loads.named(load) is not None

    def write(self, load: str, df: DataFrame) -> None:
        """Append or upsert the rows atomically. Writes are idempotent per load name."""
        if load.startswith(_COMPACTED_PREFIX):
            raise ValueError(
                f"load names starting with {_COMPACTED_PREFIX!r} are reserved"
            )
        self.create()
        numbered_df = self.spec.conform(load, df).withColumn(
            "load_number", F.lit(self._loads.next_number())
        )
        self._write(
            load, numbered_df, self.spec.partition if self.spec.unit == "month" else {}
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows with `load_name`, plus `in_day` or `in_month` if the table is partitioned.

        If `near` is given, the read is pruned to the partitions that its rows fall in.
        """
        pieces = self._pieces()
        if near is None or not self.spec.partition or not pieces:
            return self._merged(pieces).drop("load_number")
        partitions = self._partitions_holding(near)
        df = self._merged(
            [piece for piece in pieces if _parse_partition(piece) in ("", *partitions)]
        )
        return df.filter(
            _build_partition_dir_name(*self.spec.partition).isin(partitions)
        ).drop("load_number")

    def read_load(self, load: str) -> DataFrame:
        """Return the rows appended by the given load."""
        load_dirs = [
            live_load.subfolder
            for live_load in self._loads.live()
            if live_load.name == load
        ]
        return (
            self._scan(load_dirs or self._pieces())
            .filter(F.col("load_name") == load)
            .drop("load_number")
        )

    def writes(self) -> DataFrame:
        """Return all rows with their `load_number`, including those superseded since the last compaction."""
        return self._scan(self._pieces())

    def compact(self, max_loads: int = 0, max_pieces: int = 1) -> None:
        """Merge the loads written since the last compaction into one, if there are more than `max_loads`.

        Older rows are rewritten only for partitions that would otherwise have more than `max_pieces` pieces.
        Readers see the old files until the result is committed. If two compactions race, the first to commit wins.
        """
        live_loads = self._loads.live()
        manifest, uncompacted_dirs = self._layout(live_loads)
        if max_loads and len(uncompacted_dirs) <= max_loads:
            return
        affected_partitions = (
            self._partitions_holding(self._scan(uncompacted_dirs))
            if self.spec.partition
            else [""] * bool(uncompacted_dirs)
        )
        piece_counts = Counter(
            [*map(_parse_partition, manifest.pieces), *affected_partitions]
        )
        pieces_to_rewrite = [
            piece
            for piece in manifest.pieces
            if piece_counts[_parse_partition(piece)] > max_pieces
        ]
        if not uncompacted_dirs and not pieces_to_rewrite:
            return
        generation = manifest.generation + 1
        load_name = f"{_COMPACTED_PREFIX}{generation}.{uuid.uuid4().hex[:8]}"
        compacted_dir = self._write(
            load_name,
            self._merged([*pieces_to_rewrite, *uncompacted_dirs]),
            self.spec.partition,
        ).subfolder
        new_pieces = (
            self._loads.folder.find(f"{compacted_dir}/*=*")
            if self.spec.partition
            else [compacted_dir]
        )
        pieces = sorted({*manifest.pieces, *new_pieces}.difference(pieces_to_rewrite))
        covered_dirs = [
            load.subfolder
            for load in live_loads
            if _get_compaction_generation(load) < generation
        ]
        self._loads.folder.create_file(
            _get_manifest_path(generation),
            json.dumps((generation, covered_dirs, pieces)).encode(),
        )
        for covered_dir in self._recorded(generation).covers:
            self._loads.retire(Load.of(covered_dir))

    def _layout(self, live_loads: list[Load]) -> tuple[_Compaction, list[str]]:
        """Return the latest compaction manifest and the directories of the loads it does not cover."""
        generations = sorted(
            filter(None, map(_get_compaction_generation, live_loads)), reverse=True
        )
        manifests = (
            self._recorded(gen)
            for gen in generations
            if self._loads.folder.exists(_get_manifest_path(gen))
        )
        manifest = next(manifests, _Compaction(0, [], []))
        return manifest, [
            load.subfolder
            for load in live_loads
            if not _get_compaction_generation(load)
            and load.subfolder not in manifest.covers
        ]

    def _recorded(self, generation: int) -> _Compaction:
        return _Compaction(
            *json.loads(self._loads.folder.read_text(_get_manifest_path(generation)))
        )

    def _pieces(self) -> list[str]:
        manifest, uncompacted_dirs = self._layout(self._loads.live())
        return [*manifest.pieces, *uncompacted_dirs]

    def _partitions_holding(self, df: DataFrame) -> list[str]:
        """Return the rows' partition directory names. Safe to collect, as there is at most one per day or month."""
        dir_names_df = df.withColumns(self.spec.partition).select(
            _build_partition_dir_name(*self.spec.partition)
        )
        return [dir_name for (dir_name,) in dir_names_df.distinct().collect()]

    def _scan(self, pieces: list[str]) -> DataFrame:
        schema = f"{self.spec.columns}, load_name string, load_number int"
        partitioned_pieces = [
            piece
            for piece in pieces
            if _parse_partition(piece) or self.spec.unit == "month"
        ]
        unpartitioned_pieces = sorted(set(pieces).difference(partitioned_pieces))
        dfs = (
            [
                self._loads.read(
                    f"{schema}, in_{self.spec.unit} date", partitioned_pieces
                )
            ]
            if partitioned_pieces
            else []
        )
        if unpartitioned_pieces or not partitioned_pieces:
            dfs.append(
                self._loads.read(schema, unpartitioned_pieces).withColumns(
                    self.spec.partition
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    def _merged(self, pieces: list[str]) -> DataFrame:
        df = self._scan(pieces)
        partitions = set(map(_parse_partition, pieces))
        may_overlap = len(partitions) < len(pieces) or (
            "" in partitions and len(pieces) > 1
        )
        return self.spec.current_rows(df) if self.spec.key and may_overlap else df

    def _write(
        self, load_name: str, df: DataFrame, partition_exprs: dict[str, Column]
    ) -> Load:
        sort_columns = [
            *partition_exprs,
            *(
                self.spec.key
                or [column for column in _LOG_SORT_COLUMNS if column in df.columns]
            ),
        ]
        if partition_exprs:
            df = _cluster_for_write(df.withColumns(partition_exprs), sort_columns)
        return self._loads.write(
            load_name,
            df.sortWithinPartitions(*sort_columns) if sort_columns else df,
            partition_by=[*partition_exprs],
        )


def _cluster_for_write(df: DataFrame, sort_columns: list[str]) -> DataFrame:
    """Range-partition so each file holds few symbols of one day or month. This also splits skewed symbols or days.

    Data that fits in one file is written as one file per partition, which avoids the sampling pass for ranges.
    """
    if df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= _FILE_BYTES:
        return df.repartition(_SMALL_WRITE_TASKS, sort_columns[0])
    return df.repartitionByRange(
        *sort_columns, *(column for column in ORIGIN_COLUMNS if column in df.columns)
    )


def _get_compaction_generation(load: Load) -> int:
    """Return the generation of the compaction that wrote the load, or 0 if a job wrote it."""
    return (
        int(load.name.split(".")[1]) if load.name.startswith(_COMPACTED_PREFIX) else 0
    )


def _get_manifest_path(generation: int) -> str:
    return f"_compactions/{generation}.json"


def _build_partition_dir_name(partition_column: str) -> Column:
    """Build the name of the Hive-style partition directory that Spark writes a row to."""
    value = F.coalesce(
        F.col(partition_column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")
    )
    return F.concat(F.lit(f"{partition_column}="), value)


def _parse_partition(piece: str) -> str:
    return piece.partition("/")[2]


class Store:
    """All tables under one root directory. `external` maps selected tables to other backends, such as a database."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        external: Mapping[TableSpec, Table] | None = None,
    ) -> None:
        self.spark = configure(spark)
        self._root = Folder(spark, root)
        self._external = dict(external or {})

    def __getitem__(self, spec: TableSpec) -> Table:
        return self._external.get(spec) or self.in_folder(spec)

    def in_folder(self, spec: TableSpec) -> ParquetTable:
        """Return the Parquet table under the root directory, for jobs that need its load history."""
        return ParquetTable(self.spark, self._root.child(spec.path), spec)

    def ensure_tables(self) -> None:
        """Create any missing core tables, including external ones. Existing tables and their rows are unchanged."""
        for spec in CORE_TABLES:
            self[spec].create()

    def inventory(self) -> DataFrame:
        """Return one row per table under the root: `table_name`, `store_form`, `key_columns` and `row_count`."""
        return reduce(DataFrame.unionByName, map(self._describe, self._found_tables()))

    def compact(self) -> None:
        """Compact every table found under the root."""
        for spec in self._found_tables():
            self.in_folder(spec).compact()

    def quarantine(self, job: str, load: str, df: DataFrame) -> None:
        """Quarantine rows with a rejection `reason`. Requires `symbol` and the origin columns.

        A missing or null `payload` defaults to the row serialized as JSON.
        """
        data_columns = [
            name
            for name in df.columns
            if name not in (*ORIGIN_COLUMNS, "reason", "payload")
        ]
        existing_payload = F.col("payload") if "payload" in df.columns else F.lit(None)
        payload = F.coalesce(
            existing_payload, F.to_json(F.struct(*data_columns))
        ).alias("payload")
        self.quarantine_table(job).write(
            load,
            get_rejected_rows(df).select(*ORIGIN_COLUMNS, "symbol", "reason", payload),
        )

    def quarantined(self, job: str) -> DataFrame:
        """Return all rows quarantined by the job."""
        return self.quarantine_table(job).read()

    def quarantine_table(self, job: str) -> ParquetTable:
        """Return the table that stores the job's rejected rows."""
        return ParquetTable(
            self.spark, self._root.child(f"quarantine/{job}"), QUARANTINE
        )

    def _found_tables(self) -> list[TableSpec]:
        paths = self._root.find(f"{{append,keyed}}/*/{_METADATA_FILE}")
        table_metadata = [json.loads(self._root.read_text(path)) for path in paths]
        if not table_metadata:
            raise FileNotFoundError(f"no store has been set up in {self._root.path}")
        return [
            TableSpec(**metadata | {"key": tuple(metadata["key"])})
            for metadata in table_metadata
        ]

    def _describe(self, spec: TableSpec) -> DataFrame:
        df = self.in_folder(spec).read()
        return df.agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(spec.form).alias("store_form"),
            F.lit(",".join(spec.key)).alias("key_columns"),
            F.count("*").alias("row_count"),
        )
