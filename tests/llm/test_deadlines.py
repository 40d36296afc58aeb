"""Test distributed scheduling against a sequential earliest-deadline-first reference."""

import random

from tests.made_up import make_dataframe
from tidebook.llm.deadlines import assign_slots


def test_assigns_each_slot_to_released_job_with_earliest_deadline(spark):
    rng = random.Random(1)
    releases = [0] * 90 + [rng.randrange(700) for _ in range(600)] + [10**15] * 3
    jobs = [
        (release + rng.randrange(1, 300), job_id, release)
        for job_id, release in enumerate(releases)
    ]
    expected, pending, slot = {}, set(jobs), -1
    while pending:
        slot = max(slot + 1, min(release for _, _, release in pending))
        next_job = min(job for job in pending if job[2] <= slot)
        expected[next_job[1]] = slot
        pending.remove(next_job)

    actual = assign_slots(
        make_dataframe(spark, "deadline long, name long, release long", jobs),
        ["deadline", "name"],
        stretch=50,
    )
    assert dict(actual.select("name", "slot").collect()) == expected
