"""Shared test helpers."""

import io
import math
import os
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources.tables import SCHEMAS, table_path


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write the input tables to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(rows, name), table_path(str(data_dir), name))
    return str(data_dir)


def build_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive from ``(name, content)`` pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def load_valid_ratings(data_dir: str, name: str = "ratings") -> pd.DataFrame:
    """Load in-range ratings into pandas, adding genre ``labels`` and their count as ``weight``."""
    ratings = read_pandas_table(data_dir, name).query("0.5 <= rating <= 5")
    ratings = ratings.merge(
        read_pandas_table(data_dir, "movies"), how="left", on="movie_id"
    )
    labels = ratings["genres"].fillna("(no genres listed)").str.split("|")
    return ratings.assign(labels=labels, weight=labels.str.len())


def load_validation_rows(data_dir: str) -> pd.DataFrame:
    """Load the valid holdout ratings whose user and movie both appear in the training set."""
    train = load_valid_ratings(data_dir)
    holdout = load_valid_ratings(data_dir, "holdout_ratings")
    return holdout[
        holdout.user_id.isin(train.user_id) & holdout.movie_id.isin(train.movie_id)
    ]


def compute_regularized_effects(
    train: pd.DataFrame,
) -> tuple[float, pd.Series, pd.Series]:
    """Compute the unweighted global mean, movie effects and user effects with a penalty of 5."""
    mu = train.rating.mean()
    by_movie = (train.rating - mu).groupby(train.movie_id)
    b_i = by_movie.sum() / (by_movie.count() + 5)
    by_user = (train.rating - mu - train.movie_id.map(b_i)).groupby(train.user_id)
    return mu, b_i, by_user.sum() / (by_user.count() + 5)


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(table_path(data_dir, name))


def _sort_key(row: tuple) -> tuple:
    """Sort on non-float values first, so floating-point error cannot reorder keyed rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(v) else round(v, 7) for v in row if isinstance(v, float)
    ]


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, in no particular order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(map(_values_equal, a, b)), f"{a} is not {b}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual, collect_tuples(expected))
