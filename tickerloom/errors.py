"""Exceptions for expected job failures, so callers can distinguish them from crashes."""


class JobError(Exception):
    """The job cannot produce a meaningful result from its inputs."""


class MissingTableError(JobError):
    """An input table is missing from the data directory."""


class MissingColumnsError(JobError):
    """An input table is missing columns required by its schema."""


class NoEligibleTickersError(JobError):
    """No listed ticker has enough history and trading volume."""


class NoValidDownloadsError(JobError):
    """Every ticker in every price download failed validation."""


class NoTrainingRowsError(JobError):
    """There are no complete, labelled rows to train on."""


class InvalidModelError(JobError):
    """A stored model cannot be used for scoring."""
