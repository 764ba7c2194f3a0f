"""The daily pipeline: ingest, clean, publish, validate. This is the only entry point a scheduler needs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.quality import Check, standard_checks
from clickmill.plans import gates, layers
from clickmill.plans.lake import DataLake
from clickmill.schemas import BRONZE, SILVER
from clickmill.sources.message_log import MessageLog
from clickmill.sources.parquet import read_parquet
from clickmill.streaming.landing import land_messages
from clickmill.streaming.sinks import run_available_now

log = logging.getLogger(__name__)

STAGES = ("land", "clean", "summarise", "check")


@dataclass(frozen=True)
class RunOutcome:
    """The result of a pipeline run. Failed quality checks fail the ``check`` stage."""

    completed: tuple[str, ...]
    failed_stage: str | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.failed_stage is None


@dataclass(frozen=True)
class DailyPipeline:
    """Pipeline from a message log to validated reports; each stage reads the previous stage's output.

    Ingestion resumes from its checkpoint and downstream stages overwrite their tables, so the pipeline
    is safe to rerun at any time, including after a failure, and handles late and duplicate events.
    """

    spark: SparkSession
    source: MessageLog
    root: str
    checks: Sequence[Check] = field(default_factory=standard_checks)

    @property
    def lake(self) -> DataLake:
        return DataLake(self.root)

    def bronze(self) -> DataFrame:
        return read_parquet(self.spark, self.lake.bronze.table, BRONZE)

    def silver(self) -> DataFrame:
        return read_parquet(self.spark, self.lake.silver, SILVER)

    def land(self) -> None:
        run_available_now(
            land_messages(self.source.stream(self.spark), self.lake.bronze)
        )

    def clean(self) -> None:
        layers.build_silver(self.bronze(), self.lake.silver)

    def summarise(self) -> None:
        layers.publish_gold(self.silver(), self.lake)

    def check(self) -> None:
        gates.enforce_quality(gates.check_lake(self.silver(), self.lake, self.checks))

    def run(self, stages: Sequence[str] = STAGES) -> RunOutcome:
        """Run the selected stages in pipeline order, stopping at the first failure."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(
                f"Unknown stages {sorted(unknown)}; the stages are {STAGES}"
            )
        completed: list[str] = []
        for stage in (name for name in STAGES if name in stages):
            try:
                getattr(self, stage)()
            except Exception as error:
                log.error("Stage %s failed: %s", stage, error)
                return RunOutcome(tuple(completed), stage, error)
            completed.append(stage)
        return RunOutcome(tuple(completed))

    def refresh(self) -> RunOutcome:
        """Run all stages to refresh the tables before the caller reads them.

        Quality check failures leave the tables complete and are only reported; any other error is raised.
        """
        outcome = self.run()
        if outcome.error and not isinstance(outcome.error, gates.QualityFailure):
            raise outcome.error
        return outcome
