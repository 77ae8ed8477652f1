"""Reports on a stored ledger, the monthly statement, and cancellations that the ledger skips."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from razao.operators.documents import cancellation_events
from razao.operators.reports import unapplied_cancellations
from razao.operators.routing import route_envelopes
from razao.plans import reports
from razao.plans.ledger import ledger_of, routes_of
from razao.schemas import SALE_KEY
from razao.sources.ledger_store import read_ledger, write_ledger
from razao.sources.tables import load_inputs
from tests.receipts import KEY44, inputs_for, sale


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ledger") / "stored")
    write_ledger(ledger_of(load_inputs(spark, small_dir), payload=False, cluster=True), path)
    return path


@pytest.mark.parametrize("report", ["daily_sales_by_company", "tender_mix_daily", "tax_reconciliation"])
def test_stored_ledger_reports_like_the_feed(spark, small_dir, stored, report):
    job = getattr(reports, report)
    found, wanted = (sorted(map(str, job(spark, folder).collect())) for folder in (stored, small_dir))
    assert found == wanted and found


def test_statement_counts_each_sale_once(spark, stored):
    ledger = read_ledger(spark, stored)
    sales = {tuple(r[c] for c in SALE_KEY): r for r in ledger.headers.collect()}
    wanted = defaultdict(lambda: defaultdict(Decimal))

    def month_of(row):
        sale = sales[tuple(row[c] for c in SALE_KEY)]
        return wanted[sale.tenant, sale.idempresa, sale.data.date().replace(day=1)], not sale.cancelado

    for row in sales.values():
        month, live = month_of(row)
        month["sales" if live else "cancelled"] += 1
        if live:
            month["valor"] += row.valor or 0
            month["desconto"] += row.desconto or 0
    for row in ledger.lines.collect():
        month, live = month_of(row)
        if live:
            month["lines"] += 1
            month["cost"] += (row.compra or 0) * (row.qtd or 0)
            month["icms"] += row.vlricms or 0
    for row in ledger.payments.collect():
        month, live = month_of(row)
        if live and row.idfinalizadora in (1, 2):
            month["cash" if row.idfinalizadora == 1 else "card"] += row.valor or 0
    for row in ledger.archive.collect():
        month, live = month_of(row)
        month["contingency"] += live and row.status == "9"

    rows = reports.company_statement(spark, stored).collect()
    assert {(r.tenant, r.idempresa, r.month) for r in rows} == set(wanted)
    for r in rows:
        month = wanted[r.tenant, r.idempresa, r.month]
        assert {c: r[c] for c in r.asDict() if c not in ("tenant", "idempresa", "month")} == {
            c: month[c] for c in r.asDict() if c not in ("tenant", "idempresa", "month")}


def event(key, kind="110111"):
    """A made-up event on a receipt."""
    return ('<procEventoNFe xmlns="http://www.portalfiscal.inf.br/nfe"><evento><infEvento>'
            f"<chNFe>{key}</chNFe><tpEvento>{kind}</tpEvento></infEvento></evento></procEventoNFe>")


def test_cancellation_events_name_live_sales(spark):
    other = KEY44[:-1] + "5"  # made up
    inputs = inputs_for(spark, [
        event(KEY44), sale(), event(KEY44), sale(nnf="843", key=other), event(other, "110110"), event(""),
        "<procEventoNFe><evento/></procEventoNFe>", "procEventoNFe", None])
    ledger = ledger_of(inputs, payload=False)
    events = cancellation_events(route_envelopes(inputs.envelopes, routes_of(inputs)))
    assert [(r.documento, r.chave, r.events) for r in unapplied_cancellations(
        ledger.headers, ledger.archive, events).collect()] == [("000842", KEY44, 2)]
    # A redelivery of the same envelopes changes nothing.
    again = unapplied_cancellations(ledger.headers, ledger.archive, events.unionByName(events)).collect()
    assert [r.events for r in again] == [2]
