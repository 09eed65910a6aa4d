"""The reasons for which a job stops. Each is something that its user can put right."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


class JobError(Exception):
    """The base of all errors below. The command line reports these without a traceback."""


class SettingError(JobError):
    """The session lacks a setting that the job needs."""


class DeliveryError(JobError):
    """A delivery of CSV files cannot be loaded as a whole."""


class SourceError(JobError):
    """Input tables are missing or do not have the columns that the job needs."""


class MissingTableError(JobError):
    """A table or model that a job needs has not been written."""


class CheckpointMismatchError(JobError):
    """A table holds later batches than its stream remembers, so going on would double rows."""


class TrainingError(JobError):
    """No model can be fitted on the given rows."""


class MissingClassError(TrainingError):
    """The training rows do not hold both late and punctual orders."""


class ChecksFailed(JobError):
    """Some data checks have violations; ``failed`` names them."""

    def __init__(self, failed: Sequence[str]):
        super().__init__(f"{len(failed)} checks failed: {', '.join(failed)}")
        self.failed = failed


class RefreshFailed(JobError):
    """A stage of the weekly job failed; ``report`` has the status of every stage."""

    def __init__(self, stage: str, error: Exception, report: DataFrame):
        super().__init__(f"the {stage} stage failed: {error}")
        self.report = report
