"""Job status logging and notifications."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

LOG = logging.getLogger("lintel.jobs")


@dataclass
class Run:
    """Status of a single job run. Multi-stage jobs update ``stage`` as they progress."""

    job: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    stage: str | None = None
    error: BaseException | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None

    def __str__(self) -> str:
        if self.succeeded:
            return f"{self.job} succeeded (run {self.run_id})"
        stage_suffix = f" at stage {self.stage}" if self.stage else ""
        return f"{self.job} failed{stage_suffix} (run {self.run_id}): {self.error}"


# Callback invoked with the finished run, e.g. to post ``str(run)`` to a chat channel.
Notify = Callable[[Run], None]


@contextmanager
def report_job_status(job: str, notify: Notify | None = None) -> Iterator[Run]:
    """Log the outcome of the block and pass it to ``notify``. Job errors still propagate."""
    run = Run(job)
    try:
        yield run
    except BaseException as error:
        run.error = error
        raise
    finally:
        LOG.log(logging.INFO if run.succeeded else logging.ERROR, "%s", run)
        if notify:
            try:
                notify(run)
            except Exception:
                LOG.exception("could not deliver the report of run %s", run.run_id)
