"""The streaming load history on a handful of made-up events, across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from snapload.operators import history as H
from snapload.streaming.history_stream import current_history, start_history_stream

T0 = dt.datetime(2026, 6, 1, 2, 0, 0)


def _t(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _event(event_id, kind, table, load_start, file_name, recorded, **extra):
    row = {f.name: None for f in H.EVENT_SCHEMA.fields}
    row.update(event_id=event_id, event_kind=kind, table_name=table, load_start=load_start,
               file_name=file_name, recorded_at=recorded, **extra)
    if kind == "start":
        row.update(status_message=H.STARTED, run_start=T0)
    return row


# Made-up events, in the order they are delivered (one Parquet file per batch).
BATCHES = [
    [_event(1, "start", "MEMBER_A", _t(1), "member.20260601.gz", _t(1), file_size="0.1 G"),
     # A finish delivered before its start.
     _event(2, "finish", "MEMBER_B", _t(2), "member.20260602.gz", _t(3), load_finish=_t(3),
            status_message="Load Completed successfully", success="Y")],
    [_event(1, "start", "MEMBER_A", _t(1), "member.20260601.gz", _t(1), file_size="0.1 G"),  # repeat
     _event(3, "finish", "MEMBER_A", _t(1), "member.20260601.gz", _t(5), load_finish=_t(4),
            status_message="Load Failed", success="N")],
    [_event(4, "start", "MEMBER_B", _t(2), "member.20260602.gz", _t(6), file_size="0.2 G"),
     # A later finish for MEMBER_A's start wins over the earlier one.
     _event(5, "finish", "MEMBER_A", _t(1), "member.20260601.gz", _t(7), load_finish=_t(6),
            status_message="Load Completed successfully", success="Y"),
     # A finish that matches no start.
     _event(6, "finish", "MEMBER_C", _t(9), "member.20260609.gz", _t(9), load_finish=_t(9),
            status_message="Load Completed successfully", success="Y"),
     # An attempt that failed before a file was found: null file names match.
     _event(7, "start", "MEMBERCOVERAGE_A", _t(10), None, _t(10)),
     _event(8, "finish", "MEMBERCOVERAGE_A", _t(10), None, _t(11), load_finish=_t(11),
            status_message="Load Failed", success="N")],
]


def _deliver(folder: str, i: int) -> None:
    table = pa.Table.from_pandas(pd.DataFrame(BATCHES[i]), preserve_index=False)
    table = table.cast(pa.schema([
        pa.field(f.name, pa.int64() if f.name == "event_id" else
                 pa.timestamp("us") if "TimestampType" in str(f.dataType) else pa.string())
        for f in H.EVENT_SCHEMA.fields]))
    path = os.path.join(folder, f"events-{i:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def test_history_stream_survives_restart_and_odd_deliveries(spark):
    root = tempfile.mkdtemp(prefix="hist-", dir="/tmp")
    source, state = os.path.join(root, "events"), os.path.join(root, "state")
    os.makedirs(source)
    for i in range(2):
        _deliver(source, i)
    start_history_stream(spark, source, state, max_files_per_trigger=1).awaitTermination()
    first = {(r["table_name"], r["success"]) for r in current_history(spark, state).collect()}
    assert first == {("MEMBER_A", "N")}  # MEMBER_B's finish waits for its start

    _deliver(source, 2)  # arrives after a stop; the restart reuses the checkpoint
    start_history_stream(spark, source, state, max_files_per_trigger=1).awaitTermination()
    got = {(r["table_name"], r["file_name"]): r for r in current_history(spark, state).collect()}
    assert set(got) == {("MEMBER_A", "member.20260601.gz"), ("MEMBER_B", "member.20260602.gz"),
                        ("MEMBERCOVERAGE_A", None)}
    a = got[("MEMBER_A", "member.20260601.gz")]
    assert (a["success"], a["load_finish"], a["file_size"]) == ("Y", _t(6), "0.1 G")
    assert got[("MEMBER_B", "member.20260602.gz")]["success"] == "Y"
    assert got[("MEMBERCOVERAGE_A", None)]["status_message"] == "Load Failed"
