"""End-to-end pipeline from landed reviews to the bank summary, run in resumable stages."""

from dataclasses import asdict
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.jobs.load import replace_tables
from starsift.jobs.results import JobResult
from starsift.operators.cleaning import clean_reviews
from starsift.operators.collection import (
    DEFAULT_POLICY,
    CollectionPolicy,
    collect_reviews,
)
from starsift.operators.ordering import number_rows
from starsift.operators.reports import bank_summary
from starsift.operators.star_schema import to_staging_rows
from starsift.operators.verification import verification_reports
from starsift.sources import scratch
from starsift.sources.csv_files import drop_missing_text
from starsift.sources.files import find_first_existing
from starsift.sources.resources import load_analyser
from starsift.sources.tables import (
    fingerprint,
    read_apps,
    read_landed,
    ensure_parallelism,
    table_path,
)
from starsift.sources.warehouse import Warehouse

# Maps each stage to its output table, in execution order.
STAGES = {
    "collect": "clean",
    "analyse": "analysed",
    "load": "verification",
    "report": "summary",
}


class EndToEndPipeline:
    """Runs collection, analysis, warehouse load and reporting, with all tables under one ``output`` directory.

    A stage's tables and its completion marker are committed atomically, so no stage can read a partially
    written table and a restart resumes from the first unfinished stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        landed_path: str,
        apps_path: str,
        resources_dir: str,
        output: str,
        policy: CollectionPolicy = DEFAULT_POLICY,
    ):
        self.spark = spark
        self.warehouse = Warehouse(spark, output)
        self._landed_path = landed_path
        self._apps_path = find_first_existing(spark, apps_path)
        self._resources_dir = resources_dir
        self._policy = policy

    @property
    def finished(self) -> list[str]:
        """The finished stages, excluding any invalidated by a change to the collection policy or input files."""
        return self._finished_with(self._inputs())

    def run(self, stage: str | None = None) -> JobResult:
        """Run all unfinished stages and return the summary, or run one named stage and return its table.

        A named stage runs even if it has already finished, and invalidates all downstream stages.
        """
        # Fingerprint the inputs before reading them, so a file that lands mid-run makes the next run start over.
        inputs = self._inputs()
        for name in (
            [stage] if stage else list(STAGES)[len(self._finished_with(inputs)) :]
        ):
            self._run_stage(name, inputs)
        finished_stages = self._finished_with(inputs)
        tables = {STAGES[name]: self._table_of(name) for name in finished_stages[-2:]}
        return JobResult(tables.pop(STAGES[finished_stages[-1]]), tables)

    @property
    def _apps(self) -> DataFrame:
        return read_apps(self.spark, self._apps_path)

    def _inputs(self) -> dict[str, dict]:
        """Return the external dependencies (file fingerprints and policy settings), keyed by stage."""
        resource_paths = (
            table_path(self._resources_dir, name) for name in ("lexicon", "modifiers")
        )
        return {
            "collect": {
                "files": fingerprint(self.spark, self._landed_path, self._apps_path),
                **asdict(self._policy),
            },
            "analyse": {"files": fingerprint(self.spark, *resource_paths)},
        }

    def _finished_with(self, inputs: dict[str, dict]) -> list[str]:
        saved_inputs = self.warehouse.notes.get("inputs", {})
        finished_stages = self.warehouse.notes.get("finished_stages", [])
        return list(
            takewhile(
                lambda stage: saved_inputs.get(stage) == inputs.get(stage),
                finished_stages,
            )
        )

    def _run_stage(self, stage: str, inputs: dict[str, dict]) -> None:
        upstream_stages = list(STAGES)[: list(STAGES).index(stage)]
        if unfinished_stages := upstream_stages[len(self._finished_with(inputs)) :]:
            raise ValueError(
                f"Stage {stage} needs these to finish first: {', '.join(unfinished_stages)}"
            )
        handlers = {
            "collect": self._collect,
            "analyse": self._analyse,
            "load": self._load,
            "report": self._report,
        }
        with scratch.short_lived(self.spark), self.warehouse.transaction():
            self.warehouse.replace(STAGES[stage], handlers[stage]())
            self.warehouse.notes.update(
                finished_stages=[*upstream_stages, stage], inputs=inputs
            )

    def _table_of(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(*self.warehouse.paths(STAGES[stage]))

    def _collect(self) -> DataFrame:
        landed_df = read_landed(self.spark, self._landed_path)
        return clean_reviews(
            collect_reviews(landed_df, self._apps, self._policy), "collection_order"
        )

    def _analyse(self) -> DataFrame:
        # Drop null placeholders such as N/A, matching the CSV round trip between the standalone jobs.
        numbered_df = number_rows(
            drop_missing_text(self._table_of("collect")), ["collection_order"]
        )
        analyser = load_analyser(self.spark, self._resources_dir)
        return analyser.analyse(ensure_parallelism(numbered_df)).select(
            *schemas.ANALYSED_COLUMNS
        )

    def _load(self) -> DataFrame:
        replace_tables(
            self.warehouse, to_staging_rows(self._table_of("analyse")), self._apps
        )
        return verification_reports(self.warehouse.banks, self.warehouse.reviews)

    def _report(self) -> DataFrame:
        return bank_summary(self._table_of("analyse"))
