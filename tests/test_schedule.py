from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from daylake import Retention
from daylake.days import shift, span
from daylake.plans.schedule import lookback_days, parse_days, plan_load

DAYS = st.sampled_from(span(20251025, 20251108))


def test_lookback_includes_yesterday_from_8am():
    assert lookback_days(datetime(2025, 12, 1, 7, 59, 59)) == [
        20251129,
        20251128,
        20251127,
    ]
    assert lookback_days(datetime(2025, 12, 1, 8)) == [20251130, 20251129, 20251128]


def test_parse_days_preserves_order_and_duplicates():
    assert parse_days("20251105, 2025-11-03,,20251105 ") == [
        20251105,
        20251103,
        20251105,
    ]


def test_nothing_expires_when_retention_exceeds_lookback():
    days = span(20251029, 20251202)
    plan = plan_load(days, [], [], Retention(copy_days=2, table_days=15, lookback=10))
    assert plan.write_tables == set(days)
    assert plan.write_copies == {20251201, 20251202}


def test_skipped_day_does_not_trigger_cleanup():
    assert not plan_load(
        [20251120], [20251120, 20251108], [20251108], Retention()
    ).drop_tables


@settings(max_examples=400, deadline=None, database=None)
@given(
    days=st.lists(DAYS, max_size=8),
    tables=st.sets(DAYS),
    copies=st.sets(DAYS),
    retention=st.builds(
        Retention, st.integers(0, 4), st.integers(0, 6), st.integers(0, 9)
    ),
    force=st.booleans(),
)
def test_plan_matches_loading_days_sequentially(days, tables, copies, retention, force):
    table_state = dict.fromkeys(tables, "old")
    copy_state = dict.fromkeys(copies, "old")
    for day in days:
        if force or day not in table_state:
            table_state[day] = "new"
            copy_state[day] = "new" if force else copy_state.get(day, "new")
            for state, retention_days in (
                (table_state, retention.table_days),
                (copy_state, retention.copy_days),
            ):
                for days_ago in range(retention_days, retention.lookback):
                    state.pop(shift(day, -days_ago), None)

    plan = plan_load(days, tables, copies, retention, force)

    assert (
        dict.fromkeys(tables - plan.drop_tables, "old")
        | dict.fromkeys(plan.write_tables, "new")
        == table_state
    )
    assert (
        dict.fromkeys(copies - plan.drop_copies, "old")
        | dict.fromkeys(plan.write_copies, "new")
        == copy_state
    )
