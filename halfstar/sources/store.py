"""Versioned output directories with atomic commits.

A job writes its tables to ``<folder>/v000007/<table>/`` and commits by adding ``_manifest.json``
next to them. Readers use the highest version with a manifest, so an interrupted or failed run is
never visible and the previous version stays readable. Tables are never overwritten or deleted;
``expired`` lists the versions that are safe to remove. Each directory allows one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.errors import check
from halfstar.plans.concurrency import run_concurrently
from halfstar.sources import files
from halfstar.sources.parquet import (
    WriteResult,
    empty_df,
    write_divided,
    write_with_metrics,
)
from halfstar.sources.sorted_files import (
    MergeFn,
    SortedFiles,
    write_hashed,
    write_sorted,
)

MANIFEST_FILE = "_manifest.json"
# Holds a recent version number, used to find the latest version without listing the directory.
VERSION_HINT_FILE = "_recent"
# Manifest ``details`` key listing each table's layers, which may belong to any version.
LAYERS = "layers"
# Manifest ``details`` key holding the sort key of each table that supports key lookups.
SORT_KEYS = "sort_keys"

# A DataFrame, or a factory function for DataFrames that trigger Spark jobs during planning.
TableSource = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Version:
    """A committed set of tables and the metadata recorded by the job that wrote them."""

    spark: SparkSession
    number: int
    path: str
    tables: dict[str, dict[str, Any]]
    details: dict[str, Any]

    def count(self, name: str) -> int:
        """Return the number of rows written to a table."""
        return self.tables[name]["count"]

    def read(self, name: str) -> DataFrame:
        """Read a table with the schema it was written with."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def sorted_files(self, name: str) -> SortedFiles:
        """Open a table written by ``Draft.write_sorted`` for key lookups."""
        schema = StructType.fromJson(self.tables[name]["schema"]).toDDL()
        key = self.details[SORT_KEYS][name]
        return SortedFiles(self.spark, [f"{self.path}/{name}"], schema, key)

    def read_checked(self, name: str) -> DataFrame:
        """Read a table and validate its schema and row count against the manifest."""
        df = self.spark.read.parquet(f"{self.path}/{name}")
        check(
            df.dtypes == self.read(name).dtypes,
            f"{self.path}/{name} has another schema",
        )
        check(
            df.count() == self.count(name),
            f"{self.path}/{name} has lost or gained rows",
        )
        return df


@dataclass
class Draft:
    """An uncommitted version, invisible to readers until ``commit``."""

    spark: SparkSession
    number: int
    path: str
    written: dict[str, WriteResult] = field(default_factory=dict)
    details: dict[str, Any] = field(default_factory=dict)

    def write(self, name: str, source: TableSource, **metrics: Column) -> WriteResult:
        """Write a table and compute the aggregate ``metrics`` in the same pass."""
        rows = source if isinstance(source, DataFrame) else source()
        self.written[name] = write_with_metrics(rows, f"{self.path}/{name}", **metrics)
        return self.written[name]

    def write_sorted(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        filters: bool = True,
        **metrics: Column,
    ) -> WriteResult:
        """Write a table sorted and indexed by ``key``. See ``sorted_files.write_sorted``."""
        self.written[name] = write_sorted(
            rows, f"{self.path}/{name}", key, filters, **metrics
        )
        self.details.setdefault(SORT_KEYS, {})[name] = list(key)
        return self.written[name]

    def write_hashed(
        self, name: str, rows: DataFrame, key_hash: str, merge: MergeFn | None = None
    ) -> WriteResult:
        """Write a table sorted by ``key_hash``. See ``sorted_files.write_hashed``."""
        self.written[name] = write_hashed(rows, f"{self.path}/{name}", key_hash, merge)
        self.details.setdefault(SORT_KEYS, {})[name] = [key_hash]
        return self.written[name]

    def write_all(self, tables: Mapping[str, TableSource]) -> list[WriteResult]:
        """Write independent tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.write, *table) for table in tables.items())
        )

    def write_divided(
        self, rows: DataFrame, table_name: Column, columns: Mapping[str, Sequence[str]]
    ) -> list[WriteResult]:
        """Route ``rows`` to several tables in a single pass. See ``parquet.write_divided``."""
        self.written |= write_divided(rows, self.path, table_name, columns)
        return [self.written[name] for name in columns]

    def commit(self, **details: Any) -> Version:
        """Write the manifest, making this the current version."""
        tables = {
            name: {"count": table.count, "schema": table.rows.schema.jsonValue()}
            for name, table in sorted(self.written.items())
        }
        manifest = {"details": self.details | details, "tables": tables}
        files.write_text(
            self.spark, f"{self.path}/{MANIFEST_FILE}", json.dumps(manifest)
        )
        files.write_small_file(
            self.spark,
            f"{self.path.rpartition('/')[0]}/{VERSION_HINT_FILE}",
            str(self.number),
        )
        return Version(self.spark, self.number, self.path, **manifest)


@dataclass(frozen=True)
class Store:
    """A versioned output directory."""

    spark: SparkSession
    folder: str

    def __truediv__(self, name: str) -> "Store":
        """Return the store in the subdirectory ``name``."""
        return Store(self.spark, f"{self.folder}/{name}")

    def version(self, number: int) -> Version:
        """Load a committed version by number."""
        manifest = json.loads(
            files.read_text(self.spark, f"{self._path(number)}/{MANIFEST_FILE}")
        )
        return Version(self.spark, number, self._path(number), **manifest)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self._committed(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published to {self.folder}")
        return version

    def read_latest(self, name: str, schema: str) -> DataFrame:
        """Read a table from the latest version.

        Before the first commit, return an empty DataFrame with the given DDL ``schema``.
        """
        version = self.latest()
        return version.read(name) if version else empty_df(self.spark, schema)

    def draft(self) -> Draft:
        """Start the next version, skipping any that an earlier run left uncommitted."""
        number = self._highest() + 1
        return Draft(self.spark, number, self._path(number))

    def publish(self, tables: Mapping[str, TableSource], **details: Any) -> Version:
        """Write and commit a version in one step."""
        draft = self.draft()
        draft.write_all(tables)
        return draft.commit(**details)

    def reuse_or_build(self, inputs: str, build: Callable[[Draft], None]) -> Version:
        """Return the current version if it has the same ``inputs``, otherwise build a new one.

        This lets an interrupted multi-stage job resume from its first incomplete stage.
        """
        version = self.latest()
        if version is not None and version.details.get("inputs") == inputs:
            return version
        draft = self.draft()
        build(draft)
        return draft.commit(inputs=inputs)

    def expired(self, keep: int = 1) -> list[str]:
        """Return the paths of older versions whose layers the latest ``keep`` versions don't use."""
        if keep < 1:
            raise ValueError("the current version must be kept")
        retained = list(islice(self._committed(), keep))
        table_layers = (
            layers
            for version in retained
            for layers in version.details.get(LAYERS, {}).values()
        )
        in_use = {
            f"{self.folder}/{layer.partition('/')[0]}"
            for layers in table_layers
            for layer in layers
        }
        older_paths = (
            self._path(n)
            for n in sorted(self._numbers())
            if retained and n < retained[-1].number
        )
        return [path for path in older_paths if path not in in_use]

    def _committed(self) -> Iterator[Version]:
        for number in range(self._highest(), 0, -1):
            if files.is_file(self.spark, f"{self._path(number)}/{MANIFEST_FILE}"):
                yield self.version(number)

    def _highest(self) -> int:
        """Return the highest version number in use, committed or not.

        The version hint may be stale or missing, but is never too high.
        """
        try:
            number = int(
                files.read_text(self.spark, f"{self.folder}/{VERSION_HINT_FILE}")
            )
        except (Py4JJavaError, ValueError):
            number = 0
        if number and files.exists(self.spark, self._path(number)):
            if not files.exists(self.spark, self._path(number + 1)):
                return number
        return max(self._numbers(), default=0)

    def _path(self, number: int) -> str:
        return f"{self.folder}/v{number:06d}"

    def _numbers(self) -> list[int]:
        names = files.child_names(self.spark, self.folder)
        return [int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6,}", name)]
