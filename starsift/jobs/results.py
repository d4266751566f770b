"""The job result type, with helpers for scratch cleanup and report publishing."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, wraps
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from starsift.concurrency import run_concurrently
from starsift.sources import scratch
from starsift.sources.tables import write_table

Report = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class JobResult:
    """A job's main output and its published reports, keyed by name. Reading them does not trigger recomputation."""

    rows: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)


def frees_scratch(job: Callable[..., JobResult]) -> Callable[..., JobResult]:
    """Decorate a job to delete its scratch tables on return. All results must be read back from its outputs.

    The job's first parameter must be a SparkSession or a Warehouse.
    """

    @wraps(job)
    def wrapper(*args, **kwargs) -> JobResult:
        first_arg, *_ = signature(job).bind(*args, **kwargs).args
        with scratch.short_lived(
            first_arg if isinstance(first_arg, SparkSession) else first_arg.spark
        ):
            return job(*args, **kwargs)

    return wrapper


def publish_reports(
    spark: SparkSession, output: str, **reports: Report
) -> dict[str, DataFrame]:
    """Write the reports concurrently, overwriting ``output/reports/<name>``, and return the written tables.

    If building a report triggers Spark jobs, pass it as a callable so those jobs also run concurrently.
    """

    def publish(name: str, report: Report) -> DataFrame:
        return write_table(
            report if isinstance(report, DataFrame) else report(),
            f"{output}/reports/{name}",
        )

    written = run_concurrently(
        spark, (partial(publish, name, report) for name, report in reports.items())
    )
    return dict(zip(reports, written))
