"""Per-document jobs against the row model: parsing, classification and field readers."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from razao.operators.documents import parse_documents
from tests.conftest import data_dir
from tests.row_model import Model, child, dot_dec, local, sale_inf, text


def norm(v):
    return v.normalize() if isinstance(v, Decimal) else v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def model(request):
    return Model(data_dir(request.param))


SALES = ("sale_wrapped", "sale_bare")


# Made up for the test: the root's name inside other names, in elements of its own, and in tags that don't match.
MARKUP = {"<a><ab></ab></a>": "a", "<a><b><a/></b></a>": "a", "<a><a></a></a>": "a", "<p:a><a/></p:a>": "a",
          "<a x='/>'></a>": "a", "<a/>": "a", "<a/></a>": None, "<a/><b></a>": None, "<a></a><a></a>": None,
          "<a></a></a>": None, "<a><b></b>": None, "<a></a>x": None}


def test_root_ends_with_the_last_tag(spark):
    parsed = parse_documents(spark.createDataFrame([(x,) for x in MARKUP], "xml string"))
    assert {r.xml: r.root for r in parsed.collect()} == MARKUP
    assert {r.xml for r in parsed.where("malformed").collect()} == {x for x, root in MARKUP.items() if root is None}


def test_item_and_tender_events(spark, model):
    from razao.plans import events
    items, tenders = [], []
    for seq, tenant, idempresa in model.routed:
        if model.reason(seq, tenant) is not None:
            continue
        e, xml, kind, root, _ = model.docs[seq]
        if kind not in SALES:
            continue
        inf = sale_inf(kind, root)
        dets = [d for d in inf if local(d.tag) == "det"]
        for pos, d in enumerate(dets):
            p = child(d, "prod")
            item = 1 if len(dets) == 1 else int(d.attrib["nItem"])
            items.append((seq, tenant, idempresa, pos, item, text(p, "cProd"), text(p, "CFOP"),
                          dot_dec(text(p, "qCom"), 15, 4), dot_dec(text(p, "vUnCom"), 21, 10),
                          dot_dec(text(p, "vProd"), 15, 2)))
        flat = [t for pg in inf if local(pg.tag) == "pag" for t in pg if local(t.tag) == "detPag"]
        for i, t in enumerate(flat):
            tenders.append((seq, tenant, idempresa, i + 1, text(t, "tPag"),
                            dot_dec(text(t, "vPag"), 15, 2)))
    assert bag(events.explode_items(spark, model.data_dir).collect()) == bag(items)
    assert bag(events.explode_payments(spark, model.data_dir).collect()) == bag(tenders)
