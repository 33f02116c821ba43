"""Tests that every named query handles empty tables, plus execution plan checks for the core queries."""

import re

import pytest

from feedfold import FeedRegistry, MasterRebuild
from feedfold.cli import get_named_queries
from feedfold.queries import accounts, contacts, notifications, objects
from feedfold.sources.tables import SCHEMAS, read_table
from feedfold.workspace import checkpoint_rows, new_folder_path
from tests.support.awkward_tables import write_table
from tests.support.recording import walk_plan, recorded
from tests.support.results import get_physical_plan

AGGREGATE_ROW_COUNTS = {
    "update_count": 1,
    "insert_count": 1,
    "merge_stats": 1,
    "table_shape": 3,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize("name", get_named_queries())
def test_empty_tables(spark, empty_dir, name):
    assert len(
        get_named_queries()[name](spark, empty_dir).collect()
    ) == AGGREGATE_ROW_COUNTS.get(name, 0)


def test_plan_check_detects_cross_join_upstream_of_checkpoint(spark):
    with recorded(spark) as execution:
        checkpoint_rows(
            spark.range(3).crossJoin(spark.range(3).toDF("other"))
        ).collect()
    with pytest.raises(AssertionError, match="Join|Cartesian"):
        execution.assert_sound()


def test_key_history_shuffles_rows_three_times(spark, awkward_dir):
    with recorded(spark) as execution:
        contacts.key_history(spark, awkward_dir).collect()
    assert (
        sum(
            "email" in shuffle["simpleString"]
            for shuffle in execution.nodes("^Exchange")
        )
        == 3
    )


def test_merge_order_reads_only_key_and_order_columns(spark, awkward_dir):
    with recorded(spark) as execution:
        accounts.merge_order(spark, awkward_dir).collect()
    read_schemas = " ".join(
        scan["metadata"]["ReadSchema"] for scan in execution.nodes("Scan parquet")
    )
    assert set(re.findall(r"(\w+):", read_schemas)) == {
        "account_id",
        "upload_id",
        "line_no",
    }


def test_rebuild_does_not_join_or_shuffle_file_text(spark, awkward_dir):
    objects_df = read_table(spark, awkward_dir, "stored_objects")
    with recorded(spark) as execution:
        MasterRebuild(
            spark, FeedRegistry(), objects_df, new_folder_path(spark, "rebuilt")
        ).run()
    upstream_nodes = [
        node
        for operator in execution.nodes("Join|Exchange")
        for node in walk_plan(operator)
    ]
    assert upstream_nodes and not any(
        "file_text" in node["metadata"].get("ReadSchema", "") for node in upstream_nodes
    )


def test_upsert_partially_deduplicates_before_single_shuffle(spark, awkward_dir):
    plan = get_physical_plan(accounts.upsert(spark, awkward_dir))
    assert plan.count("hashpartitioning") == 1
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")


def test_merge_stats_reads_only_key_and_order_columns(spark, awkward_dir):
    columns = re.findall(
        r"(\w+):\w+[,>]", get_physical_plan(accounts.merge_stats(spark, awkward_dir))
    )
    assert set(columns) == {"account_id", "upload_id", "line_no"}


def test_routing_needs_no_shuffle_and_parses_each_body_once(spark, awkward_dir):
    plan = get_physical_plan(notifications.feed_route(spark, awkward_dir))
    assert "Exchange" not in plan and plan.count("parseJson") == 1


def test_prefix_filter_is_pushed_down_to_scan(spark, awkward_dir):
    assert re.search(
        r"PushedFilters:.*, StringStartsWith\(object_key,mstr/\)|PushedFilters:.*Not\(StringStartsWith",
        get_physical_plan(objects.master_key_health(spark, awkward_dir)),
    )


def test_feed_overlap_does_not_read_file_text(spark, awkward_dir):
    assert "file_text" not in get_physical_plan(
        objects.feed_overlap(spark, awkward_dir)
    )
