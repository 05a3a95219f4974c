"""Status reporting for multi-step jobs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping

log = logging.getLogger(__name__)


def run_steps(steps: Mapping[str, Callable[[], object]]) -> dict[str, float]:
    """Run `steps` in order, log the status of each and return their durations in seconds.

    On the first failure, log the remaining steps as skipped and re-raise the exception.
    """
    durations: dict[str, float] = {}
    for name, step in steps.items():
        start_time = time.monotonic()
        try:
            step()
        except Exception:
            log.error("%s: failed", name)
            for skipped in list(steps)[len(durations) + 1 :]:
                log.warning("%s: skipped", skipped)
            raise
        durations[name] = time.monotonic() - start_time
        log.info("%s: succeeded in %.1f s", name, durations[name])
    return durations
