"""Streaming ledger: equal to the batch job for any split, across restarts and retries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from razao.operators import reports as rp
from razao.operators.events import archive_events
from razao.operators.gate import ack_outbox, rejected_documents
from razao.operators.merge import merge_archive, merge_stored_archive
from razao.plans.ledger import gate, ledger_of, staged
from razao.sources.tables import load_inputs, read_table
from razao.streaming import ledger_stream as ls
from tests.conftest import data_dir
from tests.receipts import inputs_for, sale, void


def land(spark, folder, landing, lo, hi, name):
    """Land the envelopes with lo <= seq < hi as one new file of the landing folder."""
    env = read_table(spark, folder, "envelopes")
    (env.where((F.col("seq") >= lo) & (F.col("seq") < hi)).orderBy("seq").coalesce(1)
     .write.parquet(os.path.join(landing, name)))


def run(spark, landing, masters, out, ckpt, files_per_batch=1):
    q = ls.start_ledger_stream(spark, os.path.join(landing, "chunk-*"), masters, out, ckpt,
                               files_per_batch=files_per_batch)
    q.awaitTermination()


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def batch(spark, folder):
    inputs = load_inputs(spark, folder)
    led = ledger_of(inputs)
    return {"headers": rows(led.headers), "lines": rows(led.lines),
            "payments": rows(led.payments), "archive": rows(led.archive),
            "daily": rows(rp.daily_sales_by_company(led.headers))}


def test_stream_equals_batch_with_restart(spark, folder, batch, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    hi = read_table(spark, folder, "envelopes").agg(F.max("seq")).first()[0] + 1
    cuts = [1, hi // 5, hi // 2, hi]
    land(spark, folder, landing, cuts[0], cuts[1], "chunk-0")
    land(spark, folder, landing, cuts[1], cuts[2], "chunk-1")
    run(spark, landing, folder, out, ckpt)
    land(spark, folder, landing, cuts[2], cuts[3], "chunk-2")
    run(spark, landing, folder, out, ckpt)
    led = ls.stream_ledger(spark, out)
    assert rows(led.headers) == batch["headers"]
    assert rows(led.lines) == batch["lines"]
    assert rows(led.payments) == batch["payments"]
    assert rows(led.archive) == batch["archive"]
    assert rows(ls.stream_daily_totals(spark, out)) == batch["daily"]


def test_retried_batch_changes_nothing(spark, folder, batch, tmp_path):
    out = str(tmp_path / "out")
    env = read_table(spark, folder, "envelopes")
    job = ls.LedgerStreamJob(folder, out)
    job.store.create(spark)
    halves = [env.where(F.col("seq") % 2 == 0), env.where(F.col("seq") % 2 == 1)]
    job(halves[0], 0)
    job(halves[0], 0)
    job(halves[1], 1)
    job(halves[1], 1)
    led = ls.stream_ledger(spark, out)
    assert rows(led.headers) == batch["headers"]
    assert rows(led.payments) == batch["payments"]
    assert rows(ls.stream_daily_totals(spark, out)) == batch["daily"]


def test_compaction_changes_nothing_that_readers_see(spark, folder, batch, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    env = read_table(spark, folder, "envelopes")
    job = ls.LedgerStreamJob(folder, out, compact_every=2)
    job.store.create(spark)
    hi = env.agg(F.max("seq")).first()[0] + 1
    parts = [env.where((F.col("seq") >= n * hi // 7) & (F.col("seq") < (n + 1) * hi // 7)) for n in range(7)]
    for number in range(3):
        job(parts[number], number)

    write = ls._write
    with monkeypatch.context() as broken:
        def stop_half_way(df, path):
            if path.endswith("upto=3/payments"):
                raise OSError("stopped while compacting, made up for the test")
            write(df, path)
        broken.setattr(ls, "_write", stop_half_way)
        with pytest.raises(OSError):
            job(parts[3], 3)
    assert job.store.latest_snapshot(spark) == 1
    seen = rows(ls.stream_ledger(spark, out).headers)

    job = ls.LedgerStreamJob(folder, out, compact_every=2)      # a restart, which repeats the batch
    job(parts[3], 3)
    assert job.store.latest_snapshot(spark) == 3
    assert rows(ls.stream_ledger(spark, out).headers) == seen
    for number in range(4, 7):
        job(parts[number], number)
    job(parts[6], 6)
    led = ls.stream_ledger(spark, out)
    assert {n: rows(df) for n, df in zip(("headers", "lines", "payments", "archive"), led.tables().values())} == {
        n: found for n, found in batch.items() if n != "daily"}
    assert rows(ls.stream_daily_totals(spark, out)) == batch["daily"]
    gated = gate(load_inputs(spark, folder))
    wanted = rejected_documents(gated)
    assert rows(ls.stream_rejects(spark, out).select(wanted.columns)) == rows(wanted)
    assert rows(ls.stream_acks(spark, out)) == rows(ack_outbox(gated, read_table(spark, folder, "ack_log")))
    # The restarted run has removed its own batch that an older snapshot covers.
    assert sorted(os.listdir(f"{out}/headers")) == [f"batch_id={n}" for n in (-1, 0, 1, 2, 4, 5, 6)]
    assert not os.listdir(f"{out}/documents")


@pytest.mark.parametrize("cuts", [[0, 5], [0, 1, 5], [0, 2, 3, 5]])
def test_rejects_and_acknowledgements_do_not_depend_on_the_split(spark, tmp_path, cuts):
    inputs = inputs_for(spark, ["<broken", sale(), sale(nnf="843"), sale(nnf="843"), void(nini="842")])
    # Deliveries 1 and 2 share an id and only the second is accepted; 3 and 4 share one and both are.
    inputs = inputs.with_envelopes(inputs.envelopes.withColumn("envelope_id", F.element_at(
        F.array(*map(F.lit, ["a", "a", "b", "b", "c"])), F.col("seq").cast("int"))))
    job = ls.LedgerStreamJob("", str(tmp_path / "out"), compact_every=2)
    job.masters = lambda session, batch: inputs.with_envelopes(batch)
    job.store.create(spark)
    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
        job(inputs.envelopes.where((F.col("seq") > low) & (F.col("seq") <= high)), number)
    gated = gate(inputs)
    acks = rows(ls.stream_acks(spark, job.store.root))
    assert acks == rows(ack_outbox(gated, inputs.ack_log)) == [("authorized", "b"), ("authorized", "c")]
    wanted = rejected_documents(gated)
    assert rows(ls.stream_rejects(spark, job.store.root).select(wanted.columns)) == rows(wanted)
    assert wanted.count() == 1


def test_stored_archives_fold_only_sales_with_several_documents(spark, capsys):
    # receipts are made up for the test
    inputs = inputs_for(spark, [sale(nnf="841"), sale(nnf="842"), sale(nnf="842"), void(nini="841"), sale(nnf="844")])
    events = staged(archive_events(gate(inputs)))
    wanted = rows(merge_archive(events))
    assert len(wanted) == 3
    assert rows(merge_stored_archive(events)) == wanted
    for cut in (1, 2, 4):
        state = staged(merge_archive(events.where(F.col("seq") <= cut)))
        assert rows(merge_stored_archive(events.where(F.col("seq") > cut), state)) == wanted
    merge_archive(events).select("status").explain()
    assert "nfxml" not in capsys.readouterr().out
