"""Command-line interface."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from halfstar.jobs import study
from halfstar.jobs.ingest import ingest_release
from halfstar.jobs.releases import Release, StoredRelease, TextRelease, ZippedRelease
from halfstar.jobs.selection import PER_GENRE, WEIGHTINGS
from halfstar.jobs.snapshots import split_release
from halfstar.jobs.training import score_pairs
from halfstar.models.sweeps import REG_PARAM_GRID
from halfstar.operators.splitting import HOLDOUT_SHARE
from halfstar.queries import all_queries
from halfstar.session import build_session
from halfstar.sources.store import Store, Version
from halfstar.sources.text import read_lines
from halfstar.streaming.ratings import ingest_lines
from halfstar.streaming.sinks import Sink
from halfstar.streaming.sources import read_line_stream


def _open_store(folder: str) -> Store:
    return Store(build_session(), folder.rstrip("/"))


def _print_table_counts(version: Version) -> None:
    for name in version.tables:
        print(f"{version.count(name):>15,} rows  {version.path}/{name}")


def _resolve_release(source: str, catalog: str | None, tables: bool) -> Release:
    if catalog:
        return TextRelease(source, catalog)
    return StoredRelease(source.rstrip("/")) if tables else ZippedRelease(source)


def _run_predict(
    source: str, catalog: str | None, tables: bool, out: str, **options
) -> None:
    """Tune a model on a release and predict ratings for the validation set."""
    release = _resolve_release(source, catalog, tables)
    submissions = study.predict(
        release, _open_store(out), study.StudyOptions(**options)
    )
    for weighting, submission in submissions.items():
        _print_table_counts(submission)
        print("{}: penalty {lam}, RMSE {rmse}".format(weighting, **submission.details))


def _run_study(
    source: str, catalog: str | None, tables: bool, out: str, **options
) -> None:
    """Run the 'predict' pipeline and generate all reports."""
    release = _resolve_release(source, catalog, tables)
    for version in study.run_study(
        release, _open_store(out), study.StudyOptions(**options)
    ).values():
        _print_table_counts(version)


def _run_split(
    source: str, catalog: str | None, tables: bool, out: str, **options
) -> None:
    """Split a release into training and validation sets and store them."""
    _print_table_counts(
        split_release(
            _resolve_release(source, catalog, tables), _open_store(out), **options
        )
    )


def _run_ingest(rating_files: str, catalog_files: str, out: str) -> None:
    """Ingest '::'-delimited text files into a table of ratings with titles and genres."""
    store = _open_store(out)
    line_dfs = (read_lines(store.spark, path) for path in (rating_files, catalog_files))
    _print_table_counts(ingest_release(*line_dfs, store))


def _run_score(model: str, pairs: str, out: str, movies: str | None) -> None:
    """Score the user-movie pairs in a Parquet table with a stored model."""
    store = _open_store(out)
    catalog = store.spark.read.parquet(movies) if movies else None
    _print_table_counts(
        score_pairs(store.spark.read.parquet(pairs), _open_store(model), store, catalog)
    )


def _list_expired_versions(folder: str, keep: int) -> None:
    """List the versions in an output folder that are no longer needed. Nothing is deleted."""
    for path in _open_store(folder).expired(keep):
        print(path)


def _run_watch(rating_files: str, out: str, every: str | None) -> None:
    """Load the rating files that have arrived in a folder since the last run."""
    sink = Sink(_open_store(out), every)
    ingest_lines(read_line_stream(sink, rating_files), sink)
    if every:
        sink.store.spark.streams.awaitAnyTermination()


def _run_query(name: str, data_dir: str, out: str | None) -> None:
    """Run a built-in query on a data directory and show its first rows."""
    query = all_queries().get(name)
    if query is None:
        raise SystemExit(f"there is no query {name!r}; see 'halfstar list'")
    options = (
        {"out_dir": out} if "out_dir" in inspect.signature(query).parameters else {}
    )
    result = query(build_session(), data_dir, **options)
    if out:
        version = (_open_store(out) / "result").publish({name: result})
        _print_table_counts(version)
        result = version.read(name)
    result.show()


def _list_queries() -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "halfstar", description="Movie-rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    for name, handler in {
        "predict": _run_predict,
        "study": _run_study,
        "split": _run_split,
    }.items():
        release_parser = add_command(name, handler, "source", "out")
        format_group = release_parser.add_mutually_exclusive_group()
        format_group.add_argument(
            "--catalog", help="catalogue files; the source is then rating text files"
        )
        format_group.add_argument(
            "--tables", action="store_true", help="the source is Parquet, not zips"
        )
        release_parser.add_argument(
            "--share", type=float, default=HOLDOUT_SHARE, help="share held out"
        )
        release_parser.add_argument(
            "--seed", type=int, default=1, help="seed of the draw"
        )
        if handler is not _run_split:
            release_parser.add_argument(
                "--penalties", type=float, nargs="+", default=REG_PARAM_GRID
            )
            weighting_kwargs = {"choices": WEIGHTINGS, "default": [PER_GENRE]}
            release_parser.add_argument("--weightings", nargs="+", **weighting_kwargs)
    add_command("ingest", _run_ingest, "rating_files", "catalog_files", "out")
    score_parser = add_command("score", _run_score, "model", "pairs", "out")
    score_parser.add_argument(
        "--movies", help="Parquet catalogue, for a model with genre effects"
    )
    expired_parser = add_command("expired", _list_expired_versions, "folder")
    expired_parser.add_argument(
        "--keep", type=int, default=1, help="how many versions stay readable"
    )
    watch_parser = add_command("watch", _run_watch, "rating_files", "out")
    watch_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    query_parser = add_command("query", _run_query, "name", "data_dir")
    query_parser.add_argument(
        "--out", help="folder for the result and any tables that the query stores"
    )
    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command named in ``argv``."""
    args = vars(_build_parser().parse_args(argv))
    args.pop("run")(**args)
