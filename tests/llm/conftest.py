"""Fixture that runs this package's `concurrent` tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest


@pytest.fixture(scope="package")
def finished(request, spark):
    """Return a completed future per selected check. Tiny Arrow batches put groups and texts at batch boundaries."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    checks = [
        item.callspec.params["check"]
        for item in request.session.items
        if "finished" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {check: pool.submit(check, session) for check in checks}
