"""Result type for jobs that write output."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

log = logging.getLogger("cohortloom")


@dataclass(frozen=True)
class JobResult:
    """A job's main output ``table`` and a ``report`` of summary metrics, which is logged on creation."""

    table: DataFrame
    report: dict[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, value in self.report.items():
            log.info("%s: %s", name, value)
