"""Stored ledgers: one-company updates, kept documents, and rows that lost their header."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from razao.operators.reports import ledger_integrity_audit
from razao.operators.routing import eligible_terminals
from razao.plans.ledger import routes_of, run_sync, sync_company
from razao.sources.ledger_store import LEDGER_TABLES, read_ledger_tables
from razao.sources.tables import load_inputs


@pytest.fixture(scope="module")
def halves(spark, small_dir, tmp_path_factory):
    """Inputs, the middle envelope number, and the ledger stored up to it."""
    inputs = load_inputs(spark, small_dir)
    middle = inputs.envelopes.agg((F.min("seq") + F.max("seq")) / 2).first()[0]
    folder = str(tmp_path_factory.mktemp("stored") / "half")
    run_sync(spark, inputs.with_envelopes(inputs.envelopes.where(F.col("seq") <= middle)), folder)
    return inputs, middle, folder


def rows_by_company(tables, name):
    """Rows of a stored table as text, told apart by company through the sale id."""
    owner = {(r.tenant, r.id): r.idempresa for r in tables["venda"].select("tenant", "id", "idempresa").collect()}
    key = "id" if name == "venda" else "idvenda"
    found = {}
    for row in tables[name].collect():
        found.setdefault((row.tenant, owner[row.tenant, row[key]]), []).append(str(row))
    return {company: sorted(rows) for company, rows in found.items()}


def test_one_company_run_leaves_the_others_alone(spark, small_dir, halves, tmp_path):
    inputs, middle, stored = halves
    terminals = eligible_terminals(inputs.tenants, inputs.empresa, inputs.configcaixa).withColumnRenamed(
        "id", "idempresa").where("serial is not null")
    counts = inputs.envelopes.join(routes_of(inputs), "remote_id").groupBy("tenant", "idempresa").count()
    chosen = terminals.join(counts, ["tenant", "idempresa"]).orderBy(F.col("count").desc(), "serial").first()
    company = (chosen.tenant, chosen.idempresa)
    rest = inputs.with_envelopes(inputs.envelopes.where(F.col("seq") > middle))
    updated = str(tmp_path / "updated")
    sync_company(spark, rest, chosen.tenant, chosen.serial, updated, os.path.join(stored, "ledger"))
    full = str(tmp_path / "full")
    run_sync(spark, inputs, full)

    before, after, whole = (read_ledger_tables(spark, os.path.join(d, "ledger")) for d in (stored, updated, full))
    for name in LEDGER_TABLES:
        old, new, every = (rows_by_company(t, name) for t in (before, after, whole))
        assert new.pop(company) == every[company]
        old.pop(company, None)
        assert len({tenant for tenant, _ in old}) < len(old)
        assert new == old
    with pytest.raises(ValueError, match="already holds a ledger"):
        sync_company(spark, rest, chosen.tenant, chosen.serial, updated)


def test_archive_keeps_the_documents(spark, small_dir, halves):
    inputs, _, stored = halves
    archive = read_ledger_tables(spark, os.path.join(stored, "ledger"))["vendaxml"]
    landed = inputs.envelopes.select(F.col("nfce").alias("nfxml"))
    assert archive.count() > 0
    assert archive.join(landed, "nfxml", "left_anti").count() == 0


def test_audit_sees_rows_without_their_header(spark, halves):
    tables = read_ledger_tables(spark, os.path.join(halves[2], "ledger"))
    assert {r.violations for r in ledger_integrity_audit(tables).collect()} == {0}
    paid = tables["vendarec"].join(tables["vendamov"].select("idvenda"), "idvenda", "left_semi").first()
    others = tables["venda"].where((F.col("id") != paid.idvenda) & ~F.col("cancelado")).first()
    lost = {**tables, "venda": tables["venda"].where(F.col("id") != paid.idvenda),
            "vendaxml": tables["vendaxml"].where(F.col("idvenda") != others.id)}
    found = {r.rule: r.violations for r in ledger_integrity_audit(lost).collect()}
    assert found == {
        "line_without_header": tables["vendamov"].where(F.col("idvenda") == paid.idvenda).count(),
        "payment_without_header": tables["vendarec"].where(F.col("idvenda") == paid.idvenda).count(),
        "archive_without_header": 1, "header_without_archive": 1, "cancelled_with_payments": 0}
