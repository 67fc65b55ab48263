"""Files of runs on storage that is slow to answer."""

import threading
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.fs as pafs

from lakeflowkit.sources import small_files


class _SlowStorage:
    """Answers a call only once another one has come, or after a while; ``together`` names the calls that met."""

    def __init__(self):
        self.fs, self.busy, self.together = pafs.LocalFileSystem(), {}, set()
        self.met = threading.Condition()

    def __getattr__(self, name):
        def call(*args, **options):
            with self.met:
                self.busy[name] = self.busy.get(name, 0) + 1
                if self.busy[name] > 1:
                    self.together.add(name)
                    self.met.notify_all()
                self.met.wait_for(lambda: name in self.together, 0.2)
                self.busy[name] -= 1
            return getattr(self.fs, name)(*args, **options)
        return call


def test_a_task_has_several_small_files_in_work_at_once(scratch, monkeypatch):
    storage = _SlowStorage()
    monkeypatch.setattr(small_files, "_opened", lambda root: (storage, scratch))
    monkeypatch.setattr(small_files, "TaskContext", SimpleNamespace(
        get=lambda: SimpleNamespace(partitionId=lambda: 0, taskAttemptId=lambda: 7)))
    # Made-up runs; "b" and "d" go on in the next batch.
    batches = [[("a", "1"), ("b", "1")], [("b", "2"), ("c", ""), ("c", "2"), ("d", "1")], [("d", "2")], [(k, "1") for k in "efg"]]
    lines = [pa.RecordBatch.from_pylist([{"k": k, "value": v} for k, v in rows]) for rows in batches]
    done = [k for b in small_files._write("", ["k"], ".txt", False)(iter(lines)) for k in b.column("k").to_pylist()]
    assert sorted(done) == list("abcdefg")

    folders = pa.RecordBatch.from_pydict({"folder": [f"k={k}" for k in done]})
    listed = pa.Table.from_batches(small_files._files("", ["k"])(iter([folders]))).sort_by("k")
    assert listed["size"].to_pylist() == [2, 4, 3, 4, 2, 2, 2]

    places = listed.append_column("start", pa.array([0] * 7)).append_column("before", pa.array([0] * 7)).select(
        ["k", "file", "start", "size", "before"]).combine_chunks().to_batches()
    back = pa.Table.from_batches(small_files._read("", ["k"], 1 << 20)(iter(places)))
    assert [(r["k"], r["line_no"], r["value"]) for r in back.to_pylist()] == [
        ("a", 1, "1"), ("b", 1, "1"), ("b", 2, "2"), ("c", 1, ""), ("c", 2, "2"), ("d", 1, "1"), ("d", 2, "2"),
        *((k, 1, "1") for k in "efg")]
    assert {"create_dir", "get_file_info", "open_input_stream"} <= storage.together
