"""What the corpus operators share on the DataFrame side."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.ranking import with_row_number
from halfstar.plans.scratch import materialize, scratch_scope

_WORKSPACE_SETTINGS = {
    # A step's shuffle files go as soon as its table is stored, so disk has to hold only the largest
    # step and not the sum of all.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches live outside the heap, once in the executor and once in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Takes a task's Arrow batches and yields the columns of its result, some rows at a time.
Kernel = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """A scratch scope, with session settings that keep its steps' disk and memory low."""
    before = {name: spark.conf.get(name) for name in _WORKSPACE_SETTINGS}
    try:
        for name, value in _WORKSPACE_SETTINGS.items():
            spark.conf.set(name, value)
        with scratch_scope():
            yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@dataclass(frozen=True)
class DocumentKey:
    """A BIGINT by which findings get back to their document.

    Two rows share a key only if they are equal in id and text, in a table of any size. Where
    ``doc_id`` is never null or repeated, it serves as it is. In any other table, the distinct pairs
    of an id and a text's SHA-256 are numbered in order, and each reading joins those ``numbers``.

    Findings grow with the corpus and are far smaller stored than in memory, so they are never
    broadcast: they meet the documents in the same merge join at every size.
    """

    numbers: DataFrame | None

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """The key of ``docs``."""
        n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
        if n_rows == n_ids:
            return cls(None)
        identities = (
            docs.withColumns(_identity_columns())
            .select(*_identity_columns())
            .distinct()
        )
        return cls(
            materialize(
                with_row_number(materialize(identities), identities.columns, "key")
            )
        )

    @property
    def is_unique(self) -> bool:
        """Whether it is known that no two rows share a key."""
        return self.numbers is None

    def texts(self, docs: DataFrame, *others: str) -> DataFrame:
        """``key``, any ``others`` columns and ``text`` of every document."""
        keyed, name = self._keyed(docs)
        return keyed.select(F.col(name).alias("key"), *others, "text")

    def attach(self, docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
        """``docs`` with their row of ``findings``, matched by ``key``, as the struct ``name``."""
        (keyed, key), packed = self._keyed(docs), findings.select(
            F.struct("*").alias(name)
        )
        match = _join_keys_equal(F.col(key), F.col(name)["key"])
        return keyed.join(packed.hint("merge"), match, "left").drop(key)

    def choose(self, docs: DataFrame, chosen: DataFrame) -> DataFrame:
        """One row of ``docs`` for each ``key`` in ``chosen``."""
        keyed, key = self._keyed(docs)
        name = unused_column_name(keyed, "chosen")
        once = keyed if self.is_unique else keyed.dropDuplicates([key])
        keys = chosen.select(F.col("key").alias(name)).hint("merge")
        return once.join(
            keys, _join_keys_equal(F.col(key), F.col(name)), "left_semi"
        ).drop(key)

    def _keyed(self, docs: DataFrame) -> tuple[DataFrame, str]:
        """``docs`` with their key in a column of its own, and that column's name."""
        name = unused_column_name(docs, "key")
        if self.is_unique:
            return docs.withColumn(name, F.col("doc_id").cast("long")), name
        numbered = left_join_as_struct(docs, self.numbers, name, **_identity_columns())
        return numbered.withColumn(name, F.col(name)["key"]), name


def _identity_columns() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id"),
        "text": F.sha2(F.coalesce("text", F.lit("")), 256),
    }


def _join_keys_equal(left: Column, right: Column) -> Column:
    """Equality of two integers, in the form that ``plans.joins.lookup`` explains."""
    return F.bitwise_not(left) == F.bitwise_not(right)


def doc_id_sort_key(*tie_breakers: str) -> Column:
    """A struct that sorts by ``doc_id`` with nulls last, then by the columns named."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *tie_breakers)


def unused_column_name(rows: DataFrame, stem: str) -> str:
    """A column name that ``rows`` does not use."""
    taken = {name.lower() for name in rows.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def left_join_as_struct(
    rows: DataFrame, table: DataFrame, name: str, **keys: Column
) -> DataFrame:
    """``rows`` with the matching row of a stored ``table``, or null, as the struct ``name``.

    ``keys`` pairs columns of the table with expressions over the rows; null matches null. As the
    table is read from storage, the join has shuffles of its own, in which Spark splits hot keys.
    """
    match = reduce(
        and_, (value.eqNullSafe(F.col(name)[key]) for key, value in keys.items())
    )
    return rows.join(table.select(F.struct("*").alias(name)), match, "left")


def flatten_struct(
    rows: DataFrame, name: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Replace the struct ``name`` by its fields, which displace columns of the same names."""
    fields = fields or rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def repartition_groups_round_robin(rows: DataFrame, number: str) -> DataFrame:
    """Bring the rows of each consecutively numbered group together, in order of ``number``.

    Groups go to the partitions in turn. Hashing so few and large groups would load some partitions
    several times as much as others.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turn = (F.col(number) % n_partitions).cast("int")
    return rows.repartitionById(n_partitions, turn).sortWithinPartitions(number)


def run_kernel(rows: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """The rows that ``kernel`` makes of each partition."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.record_batch(list(columns), names=layout.names).cast(layout)
        pa.default_memory_pool().release_unused()

    run.__name__ = _get_kernel_name(kernel)
    return rows.mapInArrow(run, schema)


def kernel_column(kernel: Kernel, schema: str, **inputs: Column | str) -> Column:
    """The struct that ``kernel`` makes of each row's ``inputs``.

    Only the inputs are sent to Python, and several such columns of a table share one worker.
    """
    layout = to_arrow_schema(StructType.fromDDL(schema))
    names = list(inputs)

    def run(rows: pa.Array) -> pa.Array:
        results = kernel(iter([pa.record_batch(rows.flatten(), names=names)]))
        parts = (
            pa.record_batch(list(columns), names=layout.names) for columns in results
        )
        return pa.concat_arrays([part.cast(layout).to_struct_array() for part in parts])

    run.__name__ = _get_kernel_name(kernel)
    fields = [
        F.col(value) if isinstance(value, str) else value for value in inputs.values()
    ]
    return F.arrow_udf(run, schema)(
        F.struct(*(f.alias(n) for f, n in zip(fields, names)))
    )


def _get_kernel_name(kernel: Kernel) -> str:
    return getattr(kernel, "func", kernel).__name__.lstrip("_")
