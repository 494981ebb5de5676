"""Log-structured tables whose update cost scales with the change size rather than the table size.

Each change is appended as a new layer and compacted only with layers of similar size, which keeps
both write and read amplification logarithmic. Each version's manifest lists the layers that make
up the table. If the table has a key, its layers are sorted and indexed by that key, so a point
lookup opens at most one file per layer.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.parquet import WriteResult, empty_df
from halfstar.sources.sorted_files import SortedFiles
from halfstar.sources.store import LAYERS, Draft, Version

# A layer is compacted with the newer ones unless it exceeds their total row count by this factor.
LAYER_RATIO = 2


@dataclass(frozen=True)
class LayeredTable:
    """A layered table with a DDL ``schema``. ``merge`` reduces rows across layers to one per key.

    Set the ``key`` columns to enable lookups by key.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    key: Sequence[str] = ()

    def add(
        self,
        draft: Draft,
        previous: Version | None,
        changes: DataFrame,
        **metrics: Column,
    ) -> WriteResult:
        """Append ``changes`` (one row per key) as a layer on ``previous``, compacting as needed."""
        layers = self._layers(previous)
        base_dir = _parent_dir(draft.path)
        write = partial(draft.write_sorted, key=self.key) if self.key else draft.write
        top_layer = write_result = write(f"{self.name}_changes", changes, **metrics)
        layers_to_compact, n_rows = [], write_result.count
        while layers and next(reversed(layers.values())) <= LAYER_RATIO * n_rows:
            layer, count = layers.popitem()
            layers_to_compact.append(layer)
            n_rows += count
        if layers_to_compact:
            combined = self._read(draft.spark, base_dir, layers_to_compact).unionByName(
                write_result.rows
            )
            top_layer = write(f"{self.name}_merged", self.merge(combined))
        if top_layer.count:
            layers[top_layer.path.removeprefix(f"{base_dir}/")] = top_layer.count
        draft.details.setdefault(LAYERS, {})[self.name] = layers
        return write_result

    def matching(
        self, spark: SparkSession, version: Version | None, keys: DataFrame
    ) -> DataFrame:
        """Return the unmerged rows matching ``keys``, skipping files that cannot contain them."""
        layer_dirs = [
            f"{_parent_dir(version.path)}/{layer}" for layer in self._layers(version)
        ]
        return SortedFiles(spark, layer_dirs, self.schema, self.key).matching(keys)

    def parts(self, spark: SparkSession, version: Version | Draft | None) -> DataFrame:
        """Return the unmerged rows from all layers."""
        layers = self._layers(version)
        if not layers:
            return empty_df(spark, self.schema)
        return self._read(spark, _parent_dir(version.path), layers)

    def read(self, spark: SparkSession, version: Version | None) -> DataFrame:
        """Read the table as of ``version``, or return an empty DataFrame if it is ``None``."""
        df = self.parts(spark, version)
        return self.merge(df) if len(self._layers(version)) > 1 else df

    def _layers(self, version: Version | Draft | None) -> dict[str, int]:
        return (
            dict(version.details.get(LAYERS, {}).get(self.name, {})) if version else {}
        )

    def _read(
        self, spark: SparkSession, base_dir: str, layers: Iterable[str]
    ) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *(f"{base_dir}/{layer}" for layer in layers)
        )


def merge_by_sum(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sums)

    return merge


def _parent_dir(version_path: str) -> str:
    return version_path.rpartition("/")[0]
