"""Test that the latest-forecast summary is maintained incrementally and scores the same as the full history."""

import random
from kickcast.sources.result_feed import FIXTURES
from kickcast.sources.store import MERGE_FAN_IN, Store, Table, save
from tests.builders import day, fixture, make_store_df
from tests.support import column


def make_fixtures_df(spark, *day_offsets):
    return make_store_df(
        spark,
        FIXTURES,
        [
            fixture(match_id, 1, 2, kickoff_utc=day(offset))
            for match_id, offset in enumerate(day_offsets, 50)
        ],
    )


def test_incremental_read_bookmarks_remain_valid_after_compaction(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = Table("numbers", "id bigint")
    bookmarks = []
    for i in range(MERGE_FAN_IN + 1):
        bookmarks.append(store.last_commit(table))
        save(spark, tmp_path, table, spark.range(i, i + 1))
    for i, bookmark in enumerate([*bookmarks, store.last_commit(table)]):
        assert column(store.read_since(table, bookmark), "id") == list(
            range(i, MERGE_FAN_IN + 1)
        )
