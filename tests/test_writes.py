"""The written ledger: read-back equality, per-tenant overwrite, rejects and acknowledgements."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from razao.plans.ledger import ledger_of, run_sync
from razao.sources.ledger_store import Ledger, read_ledger_tables, write_ledger
from razao.sources.tables import load_inputs
from tests.conftest import data_dir


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = data_dir("odd")
    inputs = load_inputs(spark, folder)
    out = str(tmp_path_factory.mktemp("run"))
    return inputs, run_sync(spark, inputs, out), ledger_of(inputs)


def test_read_back_equals_fold(written):
    _, result, folded = written
    for name, df in result.ledger.tables().items():
        assert bag(df) == bag(folded.tables()[name]), name


def test_rejects_are_never_acknowledged(written):
    _, result, _ = written
    rejected = result.rejects.select("feed", "envelope_id").distinct()
    assert result.acks.join(rejected, ["feed", "envelope_id"], "left_semi").count() == 0
    assert result.acks.count() == result.acks.distinct().count()


def test_rewriting_one_tenant_leaves_others_untouched(spark, written, tmp_path):
    _, result, folded = written
    path = str(tmp_path / "ledger")
    write_ledger(folded, path)
    tenants = sorted(r.tenant for r in folded.headers.select("tenant").distinct().collect())
    keep, rewrite = tenants[0], tenants[-1]
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/venda/tenant={keep}/*.parquet")}
    one = Ledger(*[df.where(F.col("tenant") == rewrite) for df in folded.tables().values()])
    write_ledger(one, path)
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/venda/tenant={keep}/*.parquet")}
    assert before == after and before
    counts = {r.tenant: r["count"] for r in
              read_ledger_tables(spark, path)["venda"].groupBy("tenant").count().collect()}
    want = {r.tenant: r["count"] for r in folded.headers.groupBy("tenant").count().collect()}
    assert counts == want


def test_sync_for_a_terminal_that_is_not_nfce_writes_empty_tables(spark, tmp_path):
    from razao.plans.ledger import sync_company
    folder = data_dir("odd")
    inputs = load_inputs(spark, folder)
    other = (inputs.configcaixa.where(F.col("equipamento").isNotNull()
                                      & (F.col("equipamento") != 3)
                                      & F.col("serial").isNotNull())
             .select("tenant", "serial").first())
    assert other is not None
    result = sync_company(spark, inputs, other.tenant, other.serial, str(tmp_path / "one"))
    assert all(df.count() == 0 for df in result.ledger.tables().values())
    assert result.rejects.count() == 0 and result.acks.count() == 0
