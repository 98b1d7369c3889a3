"""Command-line interface: `python -m quarterbook <job> <data_dir> [options]`.

Each job is exposed as a subcommand, with its optional parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quarterbook.plans.companies import reports as company_reports
from quarterbook.plans.kpis import jobs as kpi_jobs
from quarterbook.plans.kpis import stages as kpi_stages
from quarterbook.plans.loading import archives as archive_jobs
from quarterbook.plans.loading import tables as table_jobs
from quarterbook.plans.market import reports as market_reports
from quarterbook.plans.missing_data import reports as missing_data_reports
from quarterbook.plans.quality import reports as quality_reports
from quarterbook.plans.risk import features as risk_features
from quarterbook.plans.risk import model as risk_model
from quarterbook.session import build_session
from quarterbook.streaming import archives as archive_stream
from quarterbook.streaming import companies as company_streams
from quarterbook.streaming import facts as fact_streams

_JOB_MODULES = (
    archive_jobs,
    table_jobs,
    quality_reports,
    kpi_jobs,
    kpi_stages,
    missing_data_reports,
    company_reports,
    market_reports,
    risk_features,
    risk_model,
    archive_stream,
    fact_streams,
    company_streams,
)

_OPTION_HELP = {
    "output": "folder for the job's stored tables; give the same one again to resume",
    "quarter": "only this delivered quarter, such as 2024q1",
    "table": "only this table: sub, num, tag or pre",
    "company": "only the company of exactly this name",
    "companies": "only the companies of exactly these names",
    "peer": "the company to compare it with",
    "expected": "the quarters that should have been delivered",
    "keep_extra": "also store the delivered columns that the catalogue does not know",
    "load_bytes": "publish a load after about so many bytes of archives",
    "text": "search for this text instead of the folder's name_searches",
    "pattern": "search for this regular expression instead",
    "statistics": "output folder of an earlier company_missingness",
    "metric": "only this ranking metric",
    "current": "only this quarter, such as 2022Q3",
    "prior": "the quarter that rises are measured from",
    "model": "output folder of an earlier train_distress_model",
    "files_per_batch": "most input files in one batch",
}

# Extra argparse settings for options that do not take a single string.
_OPTION_KWARGS = {
    "companies": {"nargs": "+"},
    "expected": {"nargs": "+"},
    "keep_extra": {"action": "store_true"},
    "load_bytes": {"type": int},
    "files_per_batch": {"type": int},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are (spark, data_dir), keyed by name."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quarterbook", description="Quarterly company filings on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default 20)",
        )
        subparser.add_argument(
            "--save",
            help="write the whole result as Parquet to this new folder instead",
        )
        for option in inspect.signature(job).parameters:
            if option in _OPTION_HELP:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    help=_OPTION_HELP[option],
                    **_OPTION_KWARGS.get(option, {}),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job_name, num_rows, save_path = (
        options.pop(name) for name in ("job", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    try:
        result_df = discover_jobs()[job_name](build_session(), **options)
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"quarterbook: {exc}\n")
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)
