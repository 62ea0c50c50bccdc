import json
from pathlib import Path

import pytest

from daylake import Layout, Retention
from daylake.config import (
    blocks_from_file,
    feed_from_settings,
    feeds_from_file,
    find_feed,
    parse_columns,
)
from daylake.errors import SettingsError

EXAMPLES = Path(__file__).parent.parent / "examples"
ENTRIES = [
    "plain",
    {"name": "shown", "display": True},
    {"name": "worded", "display": " Yes "},
    {"name": "hidden", "display": "no"},
    {"name": "numeric", "display": 1},
    {"name": "unflagged"},
    None,
    "plain",
]


@pytest.mark.parametrize(
    "document",
    [
        ENTRIES,
        {"columns": ENTRIES},
        {"other": {"columns": ["x"]}, "calls": {"columns": ENTRIES}},
    ],
)
def test_parse_columns_supports_all_three_formats(document):
    assert parse_columns(json.dumps(document), "calls") == (
        ("plain", "shown", "worded"),
        Layout(),
    )


def test_parse_columns_reads_layout():
    document = {
        "columns": ["a", "b"],
        "partition_by": ["a"],
        "local_sort": ["b"],
        "distribute_by": None,
    }
    assert parse_columns(json.dumps(document), "calls")[1] == Layout(
        partition_by=("a",), local_sort=("b",)
    )


def test_parse_columns_returns_no_columns_for_unlisted_feed():
    assert parse_columns('{"other": {"columns": ["x"]}}', "calls")[0] == ()


@pytest.mark.parametrize("broken", ["{", "7"])
def test_malformed_column_list_error_includes_feed_name(broken):
    with pytest.raises(SettingsError, match="calls"):
        parse_columns(broken, "calls")


@pytest.mark.parametrize(
    ("flag", "active", "scheduled"),
    [
        (True, True, True),
        (" TRUE ", True, True),
        ("y", True, False),
        ("1", True, False),
        (None, False, False),
    ],
)
def test_feed_is_scheduled_only_when_flag_is_literal_true(flag, active, scheduled):
    feed = feed_from_settings({"table_name": "calls", "is_active": flag})
    assert (feed.active, feed.scheduled, feed.display) == (active, scheduled, None)


def test_example_config_loads():
    feeds = feeds_from_file(str(EXAMPLES / "feeds.json"))
    usage_feed = find_feed(feeds, "DPI_CDR")
    assert usage_feed.retention == Retention(
        2, 15, 30
    ) and usage_feed.layout.distribute_by == ("msisdn_key",)
    assert find_feed(feeds, "cis_cdr").month_copy
    assert {
        name
        for block in blocks_from_file(str(EXAMPLES / "date_blocks.json"))
        for name in block.feeds
    } <= {feed.name for feed in feeds}
    with pytest.raises(SettingsError, match="unknown feed 'roaming'"):
        find_feed(feeds, "roaming")


def test_missing_config_file_raises_error(tmp_path):
    with pytest.raises(SettingsError, match="doesn't exist"):
        feeds_from_file(str(tmp_path / "feeds.json"))


def test_feeds_can_be_keyed_by_name_and_null_settings_use_defaults(tmp_path):
    (tmp_path / "feeds.json").write_text(
        '{"calls": {"days_back_lookup": null, "s3_keep_days": 0}}'
    )
    (feed,) = feeds_from_file(str(tmp_path / "feeds.json"))
    assert (feed.name, feed.source, feed.retention) == (
        "calls",
        "calls",
        Retention(table_days=0),
    )


def test_duplicate_table_prefix_is_rejected(tmp_path):
    (tmp_path / "feeds.json").write_text(
        '{"calls": {}, "texts": {"s3_table_name": "CALLS"}}'
    )
    with pytest.raises(
        SettingsError, match="several feeds have the table prefix calls"
    ):
        feeds_from_file(str(tmp_path / "feeds.json"))
