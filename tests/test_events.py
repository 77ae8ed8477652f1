"""Event jobs against the row model, replaying one envelope at a time from an empty ledger."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from razao.plans import events
from razao.schemas import SALE_KEY
from tests.conftest import data_dir
from tests.row_model import Model, child, children, sale_inf, text


def plain(value):
    return value.normalize() if isinstance(value, Decimal) else value


def bag(rows, *names):
    """How often each row occurs; ``rows`` are Spark rows or dictionaries."""
    return Counter(tuple(plain(r[n]) for n in names) for r in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark):
    """The model, each accepted envelope's own events, and jobs that share one gated table."""
    folder = data_dir(request.param)
    model = Model(folder)
    found = {"sales": [], "voids": [], "lines": [], "payments": [], "sale_archive": [], "void_archive": []}
    for routed in list(model.routed):
        seq, tenant, _ = routed
        if model.reason(seq, tenant) is not None:
            continue
        model.routed = [routed]
        void = model.docs[seq][2] == "void"
        headers, lines, payments, archive = model.ledger()
        for kind, rows in (("voids" if void else "sales", headers), ("void_archive" if void else "sale_archive", archive)):
            found[kind] += [{"seq": seq, **dict(zip(SALE_KEY, key)), **row} for key, row in rows.items()]
        for kind, number, rows in (("lines", "item", lines), ("payments", "ntef", payments)):
            found[kind] += [{"seq": seq, **dict(zip(SALE_KEY, key)), number: n, **row} for (key, n), row in rows.items()]
    model = Model(folder)
    gated = events._gated(spark, folder, payload=True)
    patch = pytest.MonkeyPatch()
    patch.setattr(events, "_gated", lambda *args, **kwargs: gated)
    yield model, found, lambda job: job(spark, folder).collect()
    patch.undo()


def test_headers_and_sale_ids(case):
    _, found, run = case
    names = ["seq", *SALE_KEY, "data", "cfop", "valor", "subtotal", "desconto", "estadual", "federal", "basecalcicms",
             "cancelado", "canrejeicao"]
    assert bag(run(events.sale_headers), *names) == bag(found["sales"], *names)
    assert bag(run(events.void_headers), *names) == bag(found["voids"], *names)
    ids = run(events.link_sale_ids)
    assert bag(ids, *SALE_KEY) == Counter(set(bag(found["sales"] + found["voids"], *SALE_KEY)))
    assert len({r.idvenda for r in ids}) == len(ids)


def test_lines_products_and_taxes(case):
    model, found, run = case
    names = ["seq", *SALE_KEY, "item", "data", "hora", "codproduto", "qtd", "venda", "subtotal", "compra", "idgrupo",
             "cfop", "ncm", "vlricms", "vlrpis", "vlrcofins", "cancelado"]
    lines, first = run(events.sale_lines), {}
    for r in sorted(lines, key=lambda r: r.pos):        # the model keeps the first of equal item numbers
        first.setdefault((r.seq, r.tenant, r.idempresa, r.item), r)
    assert bag(first.values(), *names) == bag(found["lines"], *names)
    place = ["seq", "tenant", "idempresa", "pos"]
    assert bag(run(events.line_taxes), *place, "vlricms", "vlrpis", "vlrcofins") == bag(
        lines, *place, "vlricms", "vlrpis", "vlrcofins")
    products = Counter()
    for seq, tenant, idempresa in model.routed:
        if model.reason(seq, tenant) is None and model.docs[seq][2] != "void":
            for pos, d in enumerate(children(sale_inf(*model.docs[seq][2:4]), "det")):
                match = model.catalog_by_code.get((tenant, text(child(d, "prod"), "cProd")))
                products.update([] if match is None else [(seq, tenant, idempresa, pos, int(match.iloc[0].id))])
    assert bag(run(events.join_products), *place, "id") == products


def test_payments_and_voids(case):
    _, found, run = case
    names = ["seq", *SALE_KEY, "ntef", "idfinalizadora", "descricaofin", "data", "hora", "valor"]
    assert bag(run(events.sale_payments), *names) == bag(found["payments"], *names)
    names = ["seq", "tenant", "idempresa", "ntef", "idfinalizadora", "descricaofin"]
    assert bag(run(events.classify_tenders), *names) == bag(found["payments"], *names)
    last = {}
    for r in found["voids"]:
        key = tuple(r[c] for c in SALE_KEY)
        last[key] = max(r["seq"], last.get(key, 0))
    kept = [r for r in found["payments"] if r["seq"] > last.get(tuple(r[c] for c in SALE_KEY), 0)]
    names = ["seq", *SALE_KEY, "ntef", "valor"]
    assert len(kept) < len(found["payments"])
    assert bag(run(events.void_delete_payments), *names) == bag(kept, *names)
