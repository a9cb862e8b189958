"""Write-once loads that make every output atomic and every job idempotent.

Each write goes to a new subfolder, `<number>-<name>`, and is committed once Spark writes its `_SUCCESS`
marker. Interrupted writes are never visible, and writing an already committed name is a no-op.
Nothing is overwritten or deleted. Loads with different names can be written concurrently, in which case
they may share a sequence number.

Each load is registered by a marker file in `_live`, which moves to `_retired` once its rows are stored elsewhere.
Writes list only `_live`, so their cost does not grow with the load history.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.sources.files import Folder

_LOAD_NUMBER_DIGITS = 9
LOAD_PREFIX_GLOB = "[0-9]" * _LOAD_NUMBER_DIGITS + "-"
_LIVE, _RETIRED = "_live", "_retired"


class Load(NamedTuple):
    """A single write to a folder. Later writes have higher sequence numbers."""

    number: int
    name: str

    @property
    def subfolder(self) -> str:
        """The name of the subfolder containing this load's files."""
        return f"{self.number:0{_LOAD_NUMBER_DIGITS}d}-{self.name}"

    @classmethod
    def of(cls, subfolder: str) -> Load:
        """Parse a load from its subfolder name."""
        return cls(
            int(subfolder[:_LOAD_NUMBER_DIGITS]), subfolder[_LOAD_NUMBER_DIGITS + 1 :]
        )


class LoadFolder:
    """An append-only folder of atomic, named loads in a single file format."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.folder = Folder(spark, path)
        self.file_format = file_format

    def live(self) -> list[Load]:
        """Return the committed loads that have not been retired, oldest first."""
        return sorted(filter(self._is_finished, self._begun()))

    def history(self) -> list[Load]:
        """Return all committed loads, oldest first. This is the only operation that slows as the history grows."""
        live = self.live()
        return sorted(
            {
                *live,
                *(
                    Load.of(self.folder.read_text(path))
                    for path in self.folder.find(f"{_RETIRED}/*")
                ),
            }
        )

    def named(self, name: str) -> Load | None:
        """Return the committed load with the given name, or None if there is none."""
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(
                f"a load's name may hold only letters, digits, '_', and then '.' and '-', not {name!r}"
            )
        load = next(filter(self._is_finished, self._begun(name)), None)
        retired_marker = f"{_RETIRED}/{name}"
        return load or (
            Load.of(self.folder.read_text(retired_marker))
            if self.folder.exists(retired_marker)
            else None
        )

    def next_number(self) -> int:
        """Return the next sequence number. Numbers assigned to uncommitted writes are not reused."""
        return next((load.number for load in self._begun()), 0) + 1

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        staged: bool = False,
        partition_by: Sequence[str] = (),
    ) -> Load:
        """Write `df` as the named load, unless that load is already committed.

        A `staged` load is written to a hidden folder and then renamed, because file streams ignore success markers.
        """
        if load := self.named(name):
            return load
        load = Load(self.next_number(), name)
        self.folder.create_file(f"{_LIVE}/{load.subfolder}", load.subfolder.encode())
        target = f"_staged-{uuid.uuid4().hex}" if staged else load.subfolder
        writer = df.write.format(self.file_format).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).save(self.folder.child(target))
        if staged:
            self.folder.rename(target, load.subfolder)
        return load

    def retire(self, load: Load) -> None:
        """Mark a load as retired, keeping its files and reserving its name. It must not be the latest load."""
        self.folder.rename_once(f"{_LIVE}/{load.subfolder}", f"{_RETIRED}/{load.name}")

    def read(
        self, schema: StructType | str, subfolders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all live loads, or only the given subfolders, which may be whole loads or their partitions."""
        spark = self.folder.spark
        subfolders = (
            [load.subfolder for load in self.live()]
            if subfolders is None
            else subfolders
        )
        if subfolders:
            # These options let a single scan span partitions from multiple loads.
            options = {
                "basePath": self.folder.path,
                "ignoreInvalidPartitionPaths": True,
            }
            paths = [self.folder.pattern(subfolder) for subfolder in subfolders]
            return (
                spark.read.format(self.file_format)
                .schema(schema)
                .options(**options)
                .load(paths)
            )
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            spark.range(0)
            .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
            .limit(0)
        )

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the named load and read that load back."""
        return self.read(df.schema, [self.write(name, df).subfolder])

    def _begun(self, name_glob: str = "*") -> Iterator[Load]:
        for live_marker in self.folder.find(f"{_LIVE}/{LOAD_PREFIX_GLOB}{name_glob}"):
            yield Load.of(live_marker.removeprefix(f"{_LIVE}/"))

    def _is_finished(self, load: Load) -> bool:
        return self.folder.exists(f"{load.subfolder}/_SUCCESS")
