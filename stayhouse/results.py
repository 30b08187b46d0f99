"""The result type returned by operational jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """The outcome of a job: totals for a scheduler and the full report as a DataFrame.

    `status` is 'ok', 'warning' if the job finished with findings, or 'error' if part of it failed or it
    could not start. A job that could not start has no report. `errors` has a message per failure and finding.
    """

    job: str
    status: str
    counts: Mapping[str, int] = field(default_factory=dict)
    report: DataFrame | None = None
    errors: Iterable[str] = ()
    recommendations: Sequence[str] = ()

    @classmethod
    def finished(
        cls,
        job: str,
        counts: Mapping[str, int],
        report: DataFrame | None,
        finding_count: int = 0,
        recommendation: str | None = None,
        messages: Iterable[str] = (),
    ) -> JobResult:
        """Build the result of a completed job; `recommendation` is included only if there are findings."""
        recommendations = (recommendation,) if finding_count and recommendation else ()
        return cls(
            job,
            "warning" if finding_count else "ok",
            counts,
            report,
            messages,
            recommendations,
        )

    @classmethod
    def failure(cls, job: str, message: str) -> JobResult:
        return cls(job, "error", errors=(message,))

    @property
    def summary(self) -> str:
        details = [
            f"{name}={count}" for name, count in self.counts.items()
        ] or self.errors
        return f"{self.job} {self.status}: {', '.join(details)}"

    def as_dict(self) -> dict[str, object]:
        """Return the result as a JSON-serialisable dict, excluding the report."""
        return {
            "job": self.job,
            "status": self.status,
            "summary": self.summary,
            "counts": dict(self.counts),
            "errors": list(self.errors),
            "recommendations": list(self.recommendations),
        }
