"""Convert the live feed into a changelog of results, backed by Spark's state store.

The state holds each match's latest message. When it is superseded, the old score is retracted and the new one
emitted, so any sum over results can be maintained by adding the signed changes. Arbitrarily late messages are
accepted, so there is no watermark. State takes tens of bytes per match, on executor disks and in the checkpoint.
"""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kickcast.functions.matches import GOAL_COLS, utc_timestamp_literal, micros_between
from kickcast.models.vectors import as_matrix
from kickcast.sources.result_feed import filter_usable_messages

RETRACTED, STATED = -1, 1

# Matches whose ids differ only in this many low bits share a state row, which amortises the Python call overhead.
_PAGE_BITS = 6
_DECISION_COLUMNS = ("match_id", "updated_micros", "message_id", *GOAL_COLS)
_CHANGE_COLUMNS = ("match_id", "sign", *GOAL_COLS)
_NULL_GOALS_SENTINEL = np.iinfo(np.int64).min
# This update time marks a row as a request to re-emit the match's score rather than an update.
_NULL_TIME_SENTINEL = _NULL_GOALS_SENTINEL


def compute_result_changes(
    messages: DataFrame, restated: DataFrame | None = None
) -> DataFrame:
    """Return ``match_id``, goals and ``sign`` for each match whose latest score changes in a batch.

    The new score has the sign ``STATED``, and the previous score, if any, ``RETRACTED``. Both goal columns are
    null for a match reported as unplayed. Stale and duplicate messages produce no rows.

    Matches in the ``restated`` stream have their score retracted and re-emitted even if it is unchanged, so that a
    downstream job can replace the data it had joined to that score.
    """
    goals = (
        F.coalesce(F.col(name).cast("long"), F.lit(_NULL_GOALS_SENTINEL)).alias(name)
        for name in GOAL_COLS
    )
    updated_micros = micros_between(
        utc_timestamp_literal(datetime(1970, 1, 1)), "updated_at"
    ).alias("updated_micros")
    updates = filter_usable_messages(messages).select(
        "match_id", updated_micros, "message_id", *goals
    )
    deduplicated = updates.mapInArrow(
        _deduplicate_partition, _build_long_ddl(_DECISION_COLUMNS)
    )
    if restated is not None:
        requests = restated.select(
            "match_id",
            *(F.lit(_NULL_TIME_SENTINEL).alias(name) for name in _DECISION_COLUMNS[1:]),
        ).dropna()
        deduplicated = deduplicated.union(
            requests.mapInArrow(
                _deduplicate_partition, _build_long_ddl(_DECISION_COLUMNS)
            )
        )
    pages = deduplicated.withColumn("page", F.shiftright("match_id", _PAGE_BITS))
    changes = pages.groupBy("page").applyInPandasWithState(
        _update_result_state,
        _build_long_ddl(_CHANGE_COLUMNS),
        "decisions array<long>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return _restore_null_goals(changes)


def state_to_changes(state: DataFrame) -> DataFrame:
    """Convert a saved ``state``, read from Spark's state data source, into the changes that rebuild it from scratch."""
    flattened = F.col("value.groupState.decisions")
    width = len(_DECISION_COLUMNS)

    def unpack_record(offset: Column) -> Column:
        return F.struct(
            *(
                flattened[offset + i].alias(name)
                for i, name in enumerate(_DECISION_COLUMNS)
            )
        )

    records = state.select(
        F.inline(
            F.transform(
                F.sequence(F.lit(0), F.size(flattened) - 1, F.lit(width)), unpack_record
            )
        )
    )
    return _restore_null_goals(
        records.withColumn("sign", F.lit(STATED)).select(*_CHANGE_COLUMNS)
    )


def _restore_null_goals(changes: DataFrame) -> DataFrame:
    return changes.withColumns(
        {
            name: F.nullif(name, F.lit(_NULL_GOALS_SENTINEL)).cast("int")
            for name in GOAL_COLS
        }
    )


def _build_long_ddl(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} long" for name in column_names)


def _get_latest_per_match(records: np.ndarray) -> np.ndarray:
    newest_first = records[np.lexsort(records.T[::-1])[::-1]]
    return newest_first[np.unique(newest_first[:, 0], return_index=True)[1]]


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest message per match in each Arrow batch before the shuffle, to avoid skew from a hot key."""
    for batch in batches:
        yield pa.record_batch(
            dict(
                zip(
                    _DECISION_COLUMNS,
                    _get_latest_per_match(as_matrix(batch, _DECISION_COLUMNS)).T,
                )
            )
        )


def _update_result_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest = np.array(state.get[0] if state.exists else [], np.int64).reshape(
        -1, len(_DECISION_COLUMNS)
    )
    previous = {match_id: goals for match_id, _, _, *goals in latest.tolist()}
    restated = set()
    has_updates = False
    for batch in batches:
        rows = np.column_stack([batch[name] for name in _DECISION_COLUMNS])
        is_update = rows[:, 1] != _NULL_TIME_SENTINEL
        restated.update(rows[~is_update, 0].tolist())
        latest, has_updates = (
            _get_latest_per_match(np.concatenate([latest, rows[is_update]])),
            has_updates or is_update.any(),
        )
    if has_updates:
        state.update((latest.ravel().tolist(),))
    changes = [
        (match_id, sign, *score)
        for match_id, _, _, *goals in latest.tolist()
        if goals != previous.get(match_id) or match_id in restated
        for sign, score in ((RETRACTED, previous.get(match_id)), (STATED, goals))
        if score
    ]
    if changes:
        yield pd.DataFrame(np.array(changes, np.int64), columns=_CHANGE_COLUMNS)
