"""Landed feed responses: declared-schema reads, positions, hours and corrupt files."""

from __future__ import annotations

import json
import os

import pytest

from razao.plans.ledger import sync_responses
from razao.streaming import ledger_stream as ls
from tests.receipts import REMOTE, b64, inputs_for, sale, void


def land(root, feed, remote_id, hour, text):
    folder = os.path.join(root, f"feed={feed}", f"remote_id={remote_id}", f"hour={hour}")
    os.makedirs(folder)
    with open(os.path.join(folder, "response.json"), "w") as f:
        f.write(text)


def test_responses_reach_the_four_tables(spark, tmp_path):
    receipt = b64(sale())
    land(str(tmp_path / "landed"), "authorized", REMOTE, "2020-07-24 16", json.dumps(
        {"dados": [{"id": "e1", "nfce": receipt}, {"id": "e1", "nfce": receipt}, {"id": "e2"}]}))
    land(str(tmp_path / "landed"), "treated", REMOTE, "2020-07-24 16", '{"dados": [')
    run = sync_responses(spark, inputs_for(spark, []), str(tmp_path / "landed"), str(tmp_path / "out"))
    assert [table.count() for table in run.ledger.tables().values()] == [1, 2, 1, 1]
    assert [(r.envelope_id, r.reason) for r in run.rejects.collect()] == [("e2", "bad_payload")]
    assert [r.envelope_id for r in run.acks.collect()] == ["e1"]
    assert spark.read.parquet(str(tmp_path / "out" / "bad_responses")).count() == 1


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Five made-up responses that landed hour after hour, one of them broken, and what a batch run makes of them."""
    root = tmp_path_factory.mktemp("responses")
    inputs = inputs_for(spark, [])
    for table in ("tenants", "empresa", "configcaixa", "company_directory", "produto", "produtoimp", "ack_log"):
        getattr(inputs, table).write.parquet(str(root / "masters" / f"{table}.parquet"))
    polls = [[sale(), sale(nnf="843")], [void(nini="842"), "<broken"], None, [sale(nnf="843"), sale(nnf="844")],
             [void(nini="844"), sale(nnf="845")]]
    for number, payloads in enumerate(polls):
        hour = f"2021-05-18 {number + 10}"
        land(str(root / "landed"), "authorized", REMOTE, hour, '{"dados": [' if payloads is None else json.dumps(
            {"dados": [{"id": f"e{number}-{i}", "nfce": b64(p)} for i, p in enumerate(payloads)]}))
        file = root / "landed" / "feed=authorized" / f"remote_id={REMOTE}" / f"hour={hour}" / "response.json"
        os.utime(file, (1_600_000_000 + number, 1_600_000_000 + number))
    run = sync_responses(spark, inputs, str(root / "landed"), str(root / "out"))
    return root, contents(run.ledger), sorted(r.envelope_id for r in run.rejects.collect())


def contents(ledger):
    return {name: sorted(map(str, table.select(sorted(table.columns)).collect()))
            for name, table in ledger.tables().items()}


@pytest.mark.parametrize("files_per_batch", [1, 2, 5])
def test_streamed_responses_give_the_ledger_of_a_batch_run(spark, landed, tmp_path, files_per_batch):
    root, ledger, rejects = landed
    out = str(tmp_path / "out")
    ls.start_ledger_stream(spark, str(root / "landed"), str(root / "masters"), out, str(tmp_path / "checkpoint"),
                           files_per_batch, compact_every=2, responses=True).awaitTermination()
    assert contents(ls.stream_ledger(spark, out)) == ledger
    assert len(ledger["venda"]) == 4
    assert sorted(r.envelope_id for r in ls.stream_rejects(spark, out).collect()) == rejects == ["e1-1"]
    assert [r.hour for r in ls.stream_bad_responses(spark, out).collect()] == ["2021-05-18 12"]
    assert not os.listdir(f"{out}/responses")
