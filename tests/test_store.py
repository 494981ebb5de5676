from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.scratch import save_scratch, scratch_scope, get_shared_dir
from halfstar.sources import files
from halfstar.sources.files import fingerprint
from tests.support import assert_rows_equal


def test_publish_replaces_all_tables_atomically(spark, out):
    out.publish({"a": spark.range(1), "b": spark.range(2)})
    out.publish({"a": lambda: spark.range(3)}, note="second")

    current = out.current()
    assert list(current.tables) == ["a"]
    assert current.details == {"note": "second"}
    assert current.count("a") == current.read_checked("a").count() == 3
    assert out.version(1).read("b").count() == 2


def test_failed_write_preserves_previous_version(spark, out):
    out.publish({"a": spark.range(1)})
    failing_df = spark.range(5).select(
        F.when(F.col("id") < 4, 1).otherwise(F.raise_error("stop"))
    )
    with pytest.raises(PySparkException, match="stop"):
        out.publish({"a": spark.range(9), "b": failing_df.toDF("id")})
    assert_rows_equal(out.current().read("a"), [(0,)])

    assert out.publish({"a": spark.range(2)}).number == 3
    assert out.current().count("a") == 2


def test_no_current_version_before_first_commit(spark, out):
    out.draft().write("a", spark.range(1))
    assert out.latest() is None
    with pytest.raises(FileNotFoundError):
        out.current()


def test_read_checked_detects_row_count_and_schema_changes(spark, out):
    version = out.publish({"grown": spark.range(3), "retyped": spark.range(3)})
    spark.range(1).write.mode("append").parquet(f"{version.path}/grown")
    string_ids_df = spark.range(3).select(F.col("id").cast("string"))
    string_ids_df.write.mode("overwrite").parquet(f"{version.path}/retyped")

    with pytest.raises(DataCheckError, match="rows"):
        version.read_checked("grown")
    with pytest.raises(DataCheckError, match="schema"):
        version.read_checked("retyped")


def test_stage_is_rebuilt_only_when_input_changes(spark, out, tmp_path):
    source_dir = tmp_path / "in"
    source_dir.mkdir()
    (source_dir / "a").write_text("one")

    def run_stage():
        input_fingerprint = fingerprint(spark, str(source_dir))
        return out.reuse_or_build(
            input_fingerprint, lambda draft: draft.write("t", spark.range(1))
        ).number

    assert [run_stage(), run_stage()] == [1, 1]
    (source_dir / "a").write_text("three")
    assert run_stage() == 2
    (source_dir / "b").write_text("two")
    assert [run_stage(), run_stage()] == [3, 3]
    assert fingerprint(spark, f"{source_dir}/") == fingerprint(
        spark, f"file://{source_dir}"
    )


def test_scratch_table_exists_in_shared_dir_until_discarded(spark):
    table = save_scratch(spark.range(4), most=F.max("id"))
    assert (table.count, table.measures) == (4, {"most": 3})
    assert table.path.startswith(get_shared_dir(spark))

    table_dir = Path(table.path.removeprefix("file:"))
    assert table_dir.exists()
    table.discard()
    assert not table_dir.exists()


def test_scratch_scope_cleans_up_and_passes_retained_tables_to_parent(spark):
    def save_table():
        return save_scratch(spark.range(1))

    with scratch_scope():
        with scratch_scope():
            retained = save_table().keep()
            others = run_concurrently(spark, save_table, save_table)
        assert [
            table for table in (retained, *others) if files.exists(spark, table.path)
        ] == [retained]
    assert not files.exists(spark, retained.path)


def test_latest_version_lookup_avoids_listing_and_tolerates_invalid_hint(
    spark, out, monkeypatch
):
    for _ in range(3):
        out.draft().commit()
    with monkeypatch.context() as patch:
        patch.delattr(files, "child_names")
        assert (out.current().number, out.draft().number) == (3, 4)
    for hint in ("1", "", "99"):
        files.write_small_file(spark, f"{out.folder}/_recent", hint)
        assert out.current().number == 3
