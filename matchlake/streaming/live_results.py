"""Current state of every fixture in the live result feed.

State is kept per match_id by a custom stateful operator: the winning message
(greatest update_time, then update_id) and the set of message ids seen, so
exact repeats count once and late messages still compete. Nothing is dropped
as late; the state per fixture is bounded by its own number of messages.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matchlake.session import input_key, table_path
from matchlake.sources.tables import UPDATES_SCHEMA
from matchlake.streaming.io import change_log_writer, current_state, read_stream

OUTPUT_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("match_status", T.StringType()),
    T.StructField("match_hometeam_score", T.IntegerType()),
    T.StructField("match_awayteam_score", T.IntegerType()),
    T.StructField("last_update_time", T.TimestampType()),
    T.StructField("n_messages", T.LongType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("home", T.IntegerType()),
    T.StructField("away", T.IntegerType()),
    T.StructField("time_us", T.LongType()),
    T.StructField("update_id", T.LongType()),
    T.StructField("ids", T.ArrayType(T.LongType())),
])
STATE_COLUMNS = ["match_status", "match_hometeam_score", "match_awayteam_score",
                 "last_update_time", "n_messages"]


def _micros(ts: pd.Series) -> pd.Series:
    return pd.to_datetime(ts).astype("datetime64[us]").astype("int64")


def fold_messages(key: tuple, batches: Iterator[pd.DataFrame],
                  state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge one fixture's new messages into its state and emit the state."""
    (match_id,) = key
    rows = []
    ids: set[int] = set()
    if state.exists:
        status, home, away, time_us, update_id, seen = state.get
        rows.append((time_us, update_id, status, home, away))
        ids.update(seen)
    for pdf in batches:
        us = _micros(pdf["update_time"])
        for t, i, s, h, a in zip(us, pdf["update_id"], pdf["match_status"],
                                 pdf["match_hometeam_score"], pdf["match_awayteam_score"]):
            rows.append((int(t), int(i), s, None if pd.isna(h) else int(h),
                         None if pd.isna(a) else int(a)))
            ids.add(int(i))
    time_us, update_id, status, home, away = max(rows, key=lambda r: (r[0], r[1]))
    state.update((status, home, away, time_us, update_id, sorted(ids)))
    yield pd.DataFrame({
        "match_id": [match_id], "match_status": [status],
        "match_hometeam_score": pd.array([home], dtype="Int32"),
        "match_awayteam_score": pd.array([away], dtype="Int32"),
        "last_update_time": [pd.Timestamp(time_us, unit="us")],
        "n_messages": [len(ids)],
    })


def live_state_stream(updates: DataFrame) -> DataFrame:
    """Streaming DataFrame of changed fixture states (update mode)."""
    return updates.groupBy("match_id").applyInPandasWithState(
        fold_messages, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def run_live_results(spark: SparkSession, source: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the stream over ``source`` until the data present is
    processed, then return the state table. Progress and operator state live
    in ``{root}/checkpoint``; changed rows in ``{root}/changes``."""
    stream = read_stream(spark, source, UPDATES_SCHEMA, max_files_per_trigger)
    q = (live_state_stream(stream).writeStream.outputMode("update")
         .foreachBatch(change_log_writer(f"{root}/changes"))
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_state(spark, f"{root}/changes", ["match_id"], STATE_COLUMNS)


def stream_live_results(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or table_path(spark, f"live_results/{input_key(data_dir)}")
    return run_live_results(spark, f"{data_dir.rstrip('/')}/match_updates.parquet", root)
