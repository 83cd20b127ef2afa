"""The run store: crashes at any write, compaction that nobody notices, and sessions without settings."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import reconcile as R
from ledgerflow.schemas import STATUS_EVENTS
from ledgerflow.sources import store


class Killed(Exception):
    """Stands for the death of a run in these tests."""


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_a_run_killed_at_any_write_leaves_the_store_usable(spark, tmp_path, monkeypatch):
    tables = lambda n: {"a": spark.range(n), "b": spark.range(2 * n).withColumn("x", F.lit("é"))}
    write, commit = store._write, store._commit
    for killed_at in range(3):
        root, done = str(tmp_path / f"s{killed_at}"), []

        def dying_write(df, at, name, attempt):
            if len(done) == killed_at:
                os.makedirs(f"{at}/{name}/{attempt}/_temporary/0")  # what a killed write leaves
                raise Killed
            done.append(name)
            return write(df, at, name, attempt)

        def dying_commit(session, at, run_id, attempt, *rest):
            os.makedirs(f"{at}/_commits/{attempt}/_temporary/0")
            raise Killed

        monkeypatch.setattr(store, "_write", dying_write)
        monkeypatch.setattr(store, "_commit", dying_commit)
        with pytest.raises(Killed):
            store.write_run(spark, root, "first", tables(3))
        monkeypatch.setattr(store, "_write", write)
        monkeypatch.setattr(store, "_commit", commit)
        assert store.read_runs(spark, root, "a") is None and not store.is_committed(spark, root, "first")
        assert store.write_run(spark, root, "first", tables(3)) and not store.write_run(spark, root, "first", tables(5))
        assert rows(store.read_runs(spark, root, "a"), "id") == [(0,), (1,), (2,)]
        assert store.read_runs(spark, root, "b").count() == 6
        assert store.unused_files(spark, root).isEmpty() == (not done)


def test_tables_without_rows_and_new_columns(spark, tmp_path):
    root = str(tmp_path)
    assert store.read_runs(spark, root, "a") is None and not store.compact(spark, root)
    store.write_run(spark, root, "r/1 =x", {"a": spark.range(0)})
    assert store.read_runs(spark, root, "a").count() == 0 and store.read_runs(spark, root, "b") is None
    store.write_run(spark, root, "r2", {"a": spark.range(2).withColumn("more", F.lit(1))})
    assert rows(store.read_runs(spark, root, "a")) == [(0, 1, "r2"), (1, 1, "r2")]


def test_compaction_changes_no_answer(spark, tmp_path):
    root = str(tmp_path)
    event = lambda i, n, status, session: (i, n, status, session, None, f"m{n}" if n % 2 else None, None)
    runs = [[event(i, n, "PUSHED" if n < 3 else "IMPORTED", 7 if n == 1 else None) for i in range(n, 6)] for n in range(1, 5)]
    for n, events in enumerate(runs):
        store.write_run(spark, root, f"r{n}", {"status_events": spark.createDataFrame(events, STATUS_EVENTS).repartition(3), "own": spark.range(n + 1)})
    base = spark.range(8).select(F.col("id").alias("staging_id"), F.lit("READY").alias("status"), *[F.lit(None).cast(t).alias(c) for c, t in [("session_key", "long"), ("voucher_key", "long"), ("message", "string"), ("processed_at", "timestamp_ntz")]])
    answer = lambda: (rows(R.invoice_status(base, store.status_events(spark, root)).fillna("-").fillna(-1).drop("processed_at", "voucher_key")), rows(store.read_runs(spark, root, "own")))
    before, open_reader = answer(), store.read_runs(spark, root, "own")
    assert store.compact(spark, root, {"status_events": R.fold_events})
    assert answer() == before and open_reader.count() == 10
    assert len(store.read_runs(spark, root, "status_events").inputFiles()) == 1
    assert store.status_events(spark, root).count() == 5
    assert store.unused_files(spark, root).count() > 4
    assert not store.write_run(spark, root, "r2", {"own": spark.range(9)})  # still known as committed
    store.write_run(spark, root, "later", {"own": spark.range(1)})
    assert store.compact(spark, root, {"status_events": R.fold_events}) and answer()[0] == before[0]
    assert store.read_runs(spark, root, "own").count() == 11


def test_a_damaged_commit_record_is_an_error(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="."):
        store.commits(spark, str(tmp_path)).count()


def test_local_session_without_any_setting(tmp_path):
    code = "from ledgerflow.session import *; s = local_session(cores=1); a = shared_folder(s); assert a == shared_folder(s) and s.range(3).checkpoint().count() == 3"
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    subprocess.run([sys.executable, "-c", code], env=env, check=True, timeout=120, capture_output=True)
