"""Result interface for jobs that validate their input."""

from __future__ import annotations

from abc import ABC, abstractmethod

MAX_ERRORS_SHOWN = 10


class JobResult(ABC):
    """Result of a job. The CLI prints its messages and exits with status 1 if it failed."""

    @property
    @abstractmethod
    def failed(self) -> bool:
        """Whether the job found an error that should block downstream steps."""

    @abstractmethod
    def messages(self) -> list[str]:
        """Return a summary line, then one line per error for the first ``MAX_ERRORS_SHOWN``."""
