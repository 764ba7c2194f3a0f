"""Table locations within a data lake."""

from dataclasses import dataclass

from clickmill.streaming.sinks import StreamTarget


@dataclass(frozen=True)
class DataLake:
    """Paths to each layer's tables under a common root directory."""

    root: str

    @property
    def bronze(self) -> StreamTarget:
        return StreamTarget(f"{self.root}/bronze")

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def daily(self) -> str:
        return f"{self.root}/gold/daily_metrics"

    @property
    def funnel(self) -> str:
        return f"{self.root}/gold/category_funnel"

    @property
    def quality_report(self) -> str:
        return f"{self.root}/quality_report"

    @property
    def day_totals(self) -> str:
        """Path to the daily aggregates from which incremental runs build both gold tables."""
        return f"{self.root}/incremental/day_totals"

    def progress(self, stage: str) -> str:
        """Return the path to an incremental stage's checkpoint of processed row counts per date and layer."""
        return f"{self.root}/incremental/{stage}"
