from contextlib import ExitStack

import pytest

from navlake.session import setting


@pytest.mark.parametrize("before", [None, "before"])
@pytest.mark.parametrize(
    ("ends_first", "ends_last"), [("older", "newer"), ("newer", "older")]
)
def test_setting_is_restored_regardless_of_context_exit_order(
    spark, before, ends_first, ends_last
):
    session = spark.newSession()
    key = "spark.navlake.example"
    if before:
        session.conf.set(key, before)
    stacks = {"older": ExitStack(), "newer": ExitStack()}
    for value, stack in stacks.items():
        stack.enter_context(setting(session, key, value))
    stacks[ends_first].close()
    after_first_exit = session.conf.get(key, None)
    stacks[ends_last].close()
    assert (after_first_exit, session.conf.get(key, None)) == (ends_last, before)
