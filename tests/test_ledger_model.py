"""The Spark gate and ledger against the row-at-a-time model on the given tables.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.001`` is the
smallest regular scale.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from razao.plans.ledger import gate, ledger_of
from razao.operators import gate as gt
from razao.sources.tables import load_inputs
from tests.conftest import data_dir
from tests.row_model import Model

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = data_dir(request.param)
    inputs = load_inputs(spark, folder)
    return Model(folder), inputs


def test_gate_matches_model(case):
    model, inputs = case
    got = {(r.seq, r.tenant, r.idempresa): (r.kind, r.reason)
           for r in gt.gate_documents(gate(inputs)).collect()}
    assert got == model.gate()


def test_headers_match_model(case):
    model, inputs = case
    venda, _, _, _ = model.ledger()
    rows = ledger_of(inputs).headers.collect()
    got = {(r.tenant, r.idempresa, r.documento, r.caixa, r.numccf):
           {k: _norm(r[k]) for k in venda[next(iter(venda))]} for r in rows}
    want = {k: {c: _norm(v) for c, v in row.items()} for k, row in venda.items()}
    assert got == want


def test_lines_match_model(case):
    model, inputs = case
    _, mov, _, _ = model.ledger()
    cols = ["data", "hora", "codproduto", "qtd", "venda", "subtotal", "vlricms", "vlrpis",
            "vlrcofins", "cancelado"]
    got = {((r.tenant, r.idempresa, r.documento, r.caixa, r.numccf), r.item):
           {c: _norm(r[c]) for c in cols} for r in ledger_of(inputs).lines.collect()}
    want = {k: {c: _norm(v[c]) for c in cols} for k, v in mov.items()}
    assert got == want


def test_payments_match_model(case):
    model, inputs = case
    _, _, rec, _ = model.ledger()
    cols = ["idfinalizadora", "descricaofin", "data", "hora", "valor"]
    got = {((r.tenant, r.idempresa, r.documento, r.caixa, r.numccf), r.ntef):
           {c: _norm(r[c]) for c in cols} for r in ledger_of(inputs).payments.collect()}
    want = {k: {c: _norm(v[c]) for c in cols} for k, v in rec.items()}
    assert got == want


def test_archive_matches_model(case):
    model, inputs = case
    _, _, _, xmlt = model.ledger()
    cols = ["datanf", "chave", "status", "motivo", "nfxml"]
    got = {(r.tenant, r.idempresa, r.documento, r.caixa, r.numccf):
           {c: _norm(r[c]) for c in cols} for r in ledger_of(inputs).archive.collect()}
    want = {k: {c: _norm(v[c]) for c in cols} for k, v in xmlt.items()}
    assert got == want
