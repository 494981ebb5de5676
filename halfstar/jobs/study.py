"""End-to-end pipelines for a release. Each stage has its own directory and is reused on restart."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.jobs import reports
from halfstar.jobs.releases import Release
from halfstar.jobs.selection import PER_GENRE, ModelSelection
from halfstar.jobs.snapshots import RatingSets, split_release
from halfstar.models.effects import EffectsModel
from halfstar.models.sweeps import REG_PARAM_GRID
from halfstar.operators.splitting import HOLDOUT_SHARE
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.scratch import scratch_scope
from halfstar.sources.store import Store, TableSource, Version


@dataclass(frozen=True)
class StudyOptions:
    """Settings for the holdout split, the regularization grid and the sample weighting.

    Models with ``per_genre`` weighting are stored alongside the split. Models with ``per_rating``
    weighting are stored in a subdirectory of that name.
    """

    share: float = HOLDOUT_SHARE
    seed: int = 1
    penalties: Sequence[float] = REG_PARAM_GRID
    weightings: Sequence[str] = (PER_GENRE,)


@scratch_scope()
def predict(
    release: Release, out: Store, options: StudyOptions = StudyOptions()
) -> dict[str, Version]:
    """Split and clean the data, run model selection, and return the submission per weighting."""
    split = split_release(release, out / "split", options.share, options.seed)
    sets = RatingSets.from_split(split)

    def build_submission(weighting: str) -> Version:
        selection = _build_model_selection(sets, out, options, weighting)
        return run_concurrently(out.spark, selection.submission, selection.leaderboard)[
            0
        ]

    _, *submissions = run_concurrently(
        out.spark,
        partial(
            _publish_report, split, out / "tidy", partial(reports.tidy_tables, sets)
        ),
        *(partial(build_submission, weighting) for weighting in options.weightings),
    )
    return dict(zip(options.weightings, submissions))


@scratch_scope()
def run_study(
    release: Release, out: Store, options: StudyOptions = StudyOptions()
) -> dict[str, Version]:
    """Run the ``predict`` stages and all reports. Return stage versions keyed by directory name."""
    split = split_release(release, out / "split", options.share, options.seed)
    sets = RatingSets.from_split(split)

    def publish_reports() -> dict[str, Version]:
        builders = {
            "tidy": partial(reports.tidy_tables, sets),
            "overview": partial(reports.overview_tables, sets),
            "exploration": partial(reports.exploration_tables, sets.train, sets.movies),
        }
        return {
            name: _publish_report(split, out / name, build)
            for name, build in builders.items()
        }

    def run_model_stages(weighting: str) -> dict[str, Version]:
        selection = _build_model_selection(sets, out, options, weighting)

        def build_diagnostics() -> Mapping[str, TableSource]:
            baseline = EffectsModel.load(selection.plain_models())
            training = selection.training()
            return reports.build_diagnostic_tables(
                sets, training, selection.validation(), baseline
            )

        stages = {
            "leaderboard": selection.leaderboard(),
            "plain_models": selection.plain_models(),
            "sweeps": selection.sweeps(),
            "final_model": selection.final_model(),
            "submission": selection.submission(),
            "diagnostics": selection.stage(
                "diagnostics", lambda d: d.write_all(build_diagnostics())
            ),
        }
        prefix = "" if weighting == PER_GENRE else f"{weighting}/"
        return {prefix + name: version for name, version in stages.items()}

    results = run_concurrently(
        out.spark,
        publish_reports,
        *(partial(run_model_stages, w) for w in options.weightings),
    )
    return {"split": split} | {
        name: version for result in results for name, version in result.items()
    }


def list_published_tables(stages: Mapping[str, Version]) -> DataFrame:
    """Return ``stage``, ``table_name`` and ``n_rows`` for every table published by a study."""
    records = [
        {"stage": stage, "table_name": name, "n_rows": version.count(name)}
        for stage, version in stages.items()
        for name in version.tables
    ]
    return stages["split"].spark.createDataFrame(pa.Table.from_pylist(records))


def _build_model_selection(
    sets: RatingSets, out: Store, options: StudyOptions, weighting: str
) -> ModelSelection:
    model_store = out if weighting == PER_GENRE else out / weighting
    return ModelSelection(sets, model_store, options.penalties, weighting)


def _publish_report(
    split: Version, out: Store, tables: Callable[[], Mapping[str, TableSource]]
) -> Version:
    return out.reuse_or_build(
        split.details["inputs"], lambda draft: draft.write_all(tables())
    )
