"""The command line passes a user's choices on to the job."""

import pytest

from tagscope.cli import available_jobs, parse


def test_choices_reach_the_job(spark, small_dir):
    args, chosen = parse(["items_by_gap", small_dir, "out", "--units", "DDE", "--gap", "3"])
    assert chosen == {"units": ["DDE"], "gap": 3}
    job = available_jobs()[args.job]
    by_hand = job(spark, small_dir, units=["DDE"], gap=3).collect()
    assert by_hand and sorted(map(repr, job(spark, args.tables_dir, **chosen).collect())) == sorted(map(repr, by_hand))
    assert parse(["top_topics", small_dir, "out", "-k", "3"])[1] == {"k": 3}
    assert parse(["gap_overview", small_dir, "out", "--units"])[1] == {"units": []}


def test_a_choice_that_the_job_lacks_is_an_error(small_dir):
    with pytest.raises(SystemExit):
        parse(["top_topics", small_dir, "out", "--gap", "3"])
