"""Command-line interface: one subcommand per job, with options generated from the job function's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from latewatch.errors import JobError, RefreshFailed
from latewatch.ml import (
    encoding,
    experiments,
    features,
    first_runs,
    release,
    requests,
    scoring,
    splitting,
    training,
    what_if,
)
from latewatch.monitoring import drift, fairness, performance
from latewatch.plans import (
    changes,
    ingest,
    marts,
    quality,
    quarantine,
    refresh,
    serving,
    snapshots,
    staging,
    undeclared,
)
from latewatch.reports import adhoc, bi, cohorts, dashboard, exploration, kpis, sellers
from latewatch.session import build_session
from latewatch.sources import catalog, upkeep
from latewatch.streaming import ingest as live_ingest
from latewatch.streaming import monitoring as live_monitoring
from latewatch.streaming import orders as live_orders
from latewatch.streaming import requests as live_requests
from latewatch.streaming.runner import AVAILABLE_NOW, Pace

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    refresh.weekly_refresh,
    ingest.ingest_csv_folder,
    ingest.ingest_feed,
    ingest.ingest_orders_csv,
    ingest.ingest_reviews_csv,
    undeclared.ingest_undeclared_csv,
    staging.stg_customers,
    staging.stg_sellers,
    staging.stg_products,
    staging.stg_orders,
    staging.stg_order_items,
    staging.stg_order_payments,
    staging.stg_order_reviews,
    staging.staging_conversion_report,
    marts.build_marts,
    serving.publish_mart_catalog,
    catalog.attach_tables,
    marts.dim_customers,
    marts.dim_sellers,
    marts.fct_order_items,
    marts.fct_delivery_performance,
    marts.fct_seller_performance,
    marts.int_orders_with_delivery_delay,
    marts.int_order_reviews_joined,
    marts.int_order_items_enriched,
    marts.order_item_summary,
    changes.upsert_orders,
    changes.refresh_delivery_incremental,
    quality.quality_checks,
    quality.quality_gate,
    quality.quality_failing_values,
    quality.quality_fanout_audit,
    quality.snapshot_mart_reconciliation,
    quarantine.quarantine_failing_rows,
    snapshots.build_snapshots,
    snapshots.snapshot_delivery,
    snapshots.snapshot_sellers,
    snapshots.snapshot_training,
    kpis.delay_impact_on_review,
    kpis.headline_kpis,
    kpis.review_by_delay_bucket,
    kpis.late_rate_by_state,
    sellers.top_ten_sellers,
    sellers.top_sellers_by_state,
    cohorts.customer_ltv_cohort,
    cohorts.person_ltv_cohort,
    cohorts.approx_cohort_activity,
    dashboard.dashboard_refresh,
    dashboard.dashboard_panels,
    bi.bi_star_export,
    bi.bi_slicer_cube,
    bi.bi_measures,
    exploration.eda_report,
    exploration.eda_column_profile,
    exploration.eda_describe,
    exploration.approx_mart_percentiles,
    exploration.eda_target_balance,
    exploration.eda_delay_histogram,
    exploration.eda_review_boxplot,
    exploration.eda_correlation,
    exploration.eda_category_counts,
    exploration.eda_value_outliers,
    exploration.eda_stratified_sample,
    training.train_delay_model,
    release.release_delay_model,
    release.model_run_history,
    experiments.fit_logistic_baseline,
    experiments.fit_gradient_boosting,
    experiments.cross_validate_models,
    experiments.class_weight_comparison,
    splitting.split_training_orders,
    features.class_weights,
    encoding.feature_encoder_fit,
    encoding.feature_matrix,
    requests.validate_requests,
    scoring.score_requests_batch,
    scoring.score_open_orders,
    scoring.score_scenario_grid,
    what_if.what_if_promised_days,
    first_runs.fit_and_score_requests,
    first_runs.fit_and_stream_requests,
    first_runs.fit_and_score_open_orders,
    first_runs.fit_and_score_scenarios,
    first_runs.fit_and_vary_promised_days,
    first_runs.train_and_audit,
    performance.risk_decisions,
    performance.model_metrics,
    performance.model_roc_auc,
    performance.approx_roc_auc_by_month,
    performance.select_best_model,
    performance.model_threshold_sweep,
    performance.risk_level_outcomes,
    fairness.fairness_report,
    fairness.fairness_by_state,
    fairness.fairness_by_segment,
    drift.drift_report,
    release.drift_of_requests,
    drift.drift_between_files,
    drift.drift_by_week,
    drift.drift_requests_vs_training,
    drift.drift_ks_by_state,
    drift.drift_chi_square,
    drift.drift_significance,
    drift.approx_drift_numeric,
    live_ingest.stream_ingest_files,
    live_orders.stream_order_state,
    live_orders.stream_late_rate_by_state,
    live_requests.stream_score_requests,
    live_requests.stream_request_errors,
    live_monitoring.stream_model_metrics,
    live_monitoring.stream_category_drift,
    adhoc.run_sql,
    upkeep.compact_table,
    upkeep.list_published,
)

_HELP = {
    "source": "the folder to read from",
    "target": "the folder to publish to; without it the run is a trial and keeps nothing",
    "model": "the path of a saved model; by default the one that training saved in the target or the source",
    "order": "features of the order, such as n_items=3 order_total_value=99.90",
    "snapshot": "source is the path of a training snapshot",
    "strict": "exit with an error if a stage fails",
}
# Schedulers rely on the exit code to detect a failed stage.
_DEFAULTS = {"strict": True}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one job and show its result. Return 0 on success, or 1 if the job raises a ``JobError``."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("latewatch").setLevel(logging.INFO)

    parameters = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(args.files_per_batch, args.interval)
    if "target" in parameters and not args.target:
        log.warning("there is no --target, so this is a trial run and nothing is kept")

    spark = build_session(args.master, dict(args.conf))
    try:
        result = args.job(spark, **job_kwargs)
    except JobError as error:
        if isinstance(error, RefreshFailed):
            error.report.show(truncate=False)
        log.error("%s", error)
        return 1
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


def build_parser(
    jobs: Sequence[Job] = JOBS,
    prog: str = "latewatch",
    description: str = "Delivery analytics and delay prediction.",
) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    general = common.add_argument_group("general options")
    general.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    general.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    general.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    general.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print (default: 50)",
    )

    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        job_doc = inspect.getdoc(job).replace("``", "")
        summary = job_doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, parents=[common], help=summary, description=job_doc
        )
        subparser.set_defaults(job=job)
        type_hints = get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(
                subparser, parameter, _unwrap_optional(type_hints[parameter.name])
            )
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    """Add a CLI argument for a string, number, boolean, sequence or mapping. Other parameters are Python-only."""
    if hint is Pace:
        subparser.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
        subparser.add_argument(
            "--interval",
            help="keep watching, with a batch every '30 seconds' or the like",
        )
        return
    if hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif hint in (str, int, float):
        kwargs = {"type": hint}
    elif get_origin(hint) is Sequence and get_args(hint)[0] in (str, int):
        kwargs = {"type": get_args(hint)[0], "nargs": "+"}
    elif get_origin(hint) is Mapping:
        kwargs = {
            "type": _setting,
            "nargs": "+",
            "action": _StoreMapping,
            "metavar": "NAME=VALUE",
        }
    else:
        return
    name = parameter.name
    if parameter.default is parameter.empty:
        subparser.add_argument(name, help=_HELP.get(name), **kwargs)
    else:
        default = _DEFAULTS.get(name, parameter.default)
        help_text = _HELP.get(name, "default: %(default)s")
        subparser.add_argument(
            f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
        )


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, pairs, option_string=None) -> None:
        setattr(namespace, self.dest, dict(pairs))


def _unwrap_optional(hint: type) -> type:
    return (
        next(arg for arg in get_args(hint) if arg is not NoneType)
        if isinstance(hint, UnionType)
        else hint
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
