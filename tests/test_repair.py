"""Test repair of a star schema with duplicate and missing keys."""

import pytest

from tests.support import frame, result, tuples
from ultralake import schemas
from ultralake.operators import repair
from ultralake.operators.star import Star
from ultralake.plans import sql
from ultralake.sources import tables

REPAIRED_TABLES = (
    tables.REPAIRED_FACTS,
    tables.REPAIRED_EVENTS,
    tables.REPAIRED_ATHLETES,
)


@pytest.fixture
def broken(spark) -> Star:
    orphan = result(name="Unlisted Run", country="NOR", type="time")
    events = [
        result(),
        result(),
        result(label="80km", finishers=4),
        result(name="Unused Run"),
    ]
    return Star(
        frame(spark, schemas.FACTS, [result(), result(), result(type=None), orphan]),
        frame(spark, schemas.EVENTS, events),
        frame(spark, schemas.ATHLETES, [result(), result()]),
    )


def test_validation_reports_every_violated_rule(broken):
    violations = dict(tuples(repair.find_violations(broken, broken.mart("time"))))

    assert len(violations) == 6 and set(violations.values()) == {1}
