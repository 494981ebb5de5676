"""Tests for the CLI. The rating and catalog files written here are synthetic."""

import pytest

from halfstar.cli import main
from halfstar.queries import all_queries
from halfstar.sources.tables import table_path
from halfstar.streaming.ratings import read_ingested
from halfstar.streaming.sinks import Sink
from tests.support import assert_rows_equal


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())


def test_rejects_unknown_query():
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "nonsense", "anywhere"])


def test_split_accepts_share_option(small, out):
    main(["split", table_path(small, "release_archives"), out.folder, "--share", "0"])
    assert out.current().count("validation") == 0 < out.current().count("train")


def test_ingest_and_watch_load_text_files(out, tmp_path):
    landing_dir = tmp_path / "drops"
    catalog = tmp_path / "movies.dat"
    landing_dir.mkdir()
    (landing_dir / "ratings.dat").write_text("1::2::3::4\n")
    catalog.write_text("2::A (1999)::x\n")

    main(["ingest", str(landing_dir), str(catalog), (out / "batch").folder])
    assert_rows_equal(
        (out / "batch").current().read("enriched"), [(1, 2, 3.0, 4, "A (1999)", "x")]
    )
    main(["watch", str(landing_dir), (out / "live").folder])
    assert_rows_equal(read_ingested(Sink(out / "live"))[0], [(1, 2, 3.0, 4)])

    main(["split", (out / "batch").folder, (out / "split").folder, "--tables"])
    assert (out / "split").current().count("train") == 1
    options = [
        "--catalog",
        str(catalog),
        "--penalties",
        "2",
        "--weightings",
        "per_rating",
    ]
    main(["predict", str(landing_dir), (out / "study").folder, *options])
    assert (out / "study/per_rating/submission").current().details["lam"] == 2


def test_expired_lists_old_versions_without_deleting_them(out, capsys):
    versions = [out.draft().commit() for _ in range(3)]
    main(["expired", out.folder, "--keep", "2"])
    assert (
        capsys.readouterr().out.split() == [versions[0].path]
        and out.version(1) == versions[0]
    )
