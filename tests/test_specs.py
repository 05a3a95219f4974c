"""Test that queries without a reference SQL spec handle empty inputs."""

from tests.support import concurrent_test
from troylake.catalog import QUERIES
from troylake.specs import get_spec, spec_names

PACKAGES = (
    "troylake.plans",
    "troylake.streaming",
    "troylake.analytics",
    "troylake.quality",
)
STATEMENTS = {
    name: get_spec(package, name)
    for package in PACKAGES
    for name in spec_names(package)
}


@concurrent_test("empty", each=[name for name in QUERIES if name not in STATEMENTS])
def test_query_without_sql_spec_accepts_empty_inputs(spark, snapshot, name):
    rows = QUERIES[name](spark, snapshot).collect()
    if name == "star_integrity_checks":
        assert [row.passed for row in rows] == [True] * 6
    else:
        assert rows == []
