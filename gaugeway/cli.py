"""Command-line interface: ``python -m gaugeway JOB ...``.

Arguments are derived from each job's function signature. Parameters without a default become
positional arguments, and the rest become options.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from gaugeway.delays import jobs as delays
from gaugeway.pumps import jobs as pumps
from gaugeway.pumps import streams
from gaugeway.queries import run_query
from gaugeway.ratings import jobs as ratings
from gaugeway.routes import jobs as routes
from gaugeway.session import build_session
from gaugeway.storage import scratch_scope
from gaugeway.workbench import catalog

JOBS: dict[str, Callable] = {
    "load-readings": pumps.load_readings,
    "load-register": pumps.load_register,
    "time-readings": pumps.time_readings,
    "resample-readings": pumps.resample_readings,
    "check-deliveries": pumps.check_deliveries,
    "merge-deliveries": pumps.merge_deliveries,
    "alert-report": pumps.alert_report,
    "fleet-report": pumps.fleet_report,
    "forecast-alerts": pumps.forecast_alerts,
    "stream-ingest": streams.ingest,
    "stream-monitor": streams.monitor,
    "stream-windows": streams.window_reports,
    "stream-all": streams.all_reports,
    "stream-archive": streams.archive_windows,
    "stream-alerts": streams.append_alerts,
    "stream-alert-history": streams.append_alert_history,
    "stream-daily-stats": streams.keep_daily_stats,
    "stream-event-counts": streams.keep_event_counts,
    "stream-psi-stats": streams.keep_psi_stats,
    "stream-latest-state": streams.keep_latest_state,
    "stream-active-pumps": streams.keep_active_pumps,
    "stream-runs": streams.keep_runs,
    "stream-distinct": streams.drop_resent,
    "stream-late": streams.separate_late,
    "airfield-report": routes.airfield_report,
    "analyse-network": routes.analyse_network,
    "flight-network": routes.flight_network_report,
    "load-export": ratings.load_export,
    "validate-export": ratings.validate_export,
    "export-report": ratings.export_report,
    "movie-report": ratings.movie_report,
    "upsert-ratings": ratings.upsert_ratings,
    "baseline-report": ratings.baseline_report,
    "compare-predictions": ratings.compare_predictions,
    "match-predictions": ratings.match_predictions,
    "judge-ranking": ratings.judge_ranking,
    "train-recommender": ratings.train_recommender,
    "refresh-recommender": ratings.refresh_recommender,
    "compare-held-out": ratings.compare_held_out,
    "score-held-out": ratings.score_held_out,
    "rank-held-out": ratings.rank_held_out,
    "tune-recommender": ratings.tune_recommender,
    "recommend": ratings.recommend,
    "find-similar": ratings.find_similar,
    "summarise-raters": ratings.summarise_raters,
    "load-flights": delays.load_flights,
    "delay-report": delays.delay_report,
    "delay-statistics": delays.delay_statistics,
    "encode-flights": delays.encode_flights,
    "train-tree": delays.train_tree,
    "explain-tree": delays.explain_tree,
    "evaluate-tree": delays.evaluate_tree,
    "tune-tree": delays.tune_tree,
    "stream-delay-scores": delays.score_stream,
    "query": run_query,
    "list-tables": catalog.list_tables,
    "sql": catalog.run_sql,
    "stream-sql": catalog.run_stream_sql,
    "snapshot": catalog.snapshot,
}


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    """Return the parameters to expose on the CLI, excluding ``spark`` and keyword-only ones.

    Keyword-only parameters control a job's return value, which the CLI does not display.
    """
    parameters = inspect.signature(target).parameters.values()
    return [p for p in parameters if p.name != "spark" and p.kind is not p.KEYWORD_ONLY]


def _add_job_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_cli_parameters(target):
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        option = "--" + parameter.name.replace("_", "-")
        if dataclasses.is_dataclass(param_type):
            _add_job_arguments(parser, param_type)
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=param_type)
        elif param_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            help_text = "default: %(default)s"
            parser.add_argument(
                option, type=param_type, default=parameter.default, help=help_text
            )


def _build_job_kwargs(target: Callable, args: argparse.Namespace) -> dict:
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            kwargs[parameter.name] = param_type(**_build_job_kwargs(param_type, args))
        else:
            kwargs[parameter.name] = getattr(args, parameter.name)
    return kwargs


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugeway", description="Run one of the library's jobs."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("`", "")
        _add_job_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gaugeway").setLevel(logging.INFO)
    job = jobs[args.job]
    spark = build_session(f"gaugeway {args.job}", args.master)
    with scratch_scope():
        job(spark, **_build_job_kwargs(job, args))
