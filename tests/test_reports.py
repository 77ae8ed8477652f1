"""Reports over the ledger against plain-Python computations from the row model."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from razao.operators import reports as rp
from razao.plans.ledger import ledger_of
from razao.sources.tables import load_inputs
from tests.conftest import data_dir
from tests.row_model import Model


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark):
    folder = data_dir(request.param)
    model = Model(folder)
    venda, mov, rec, xmlt = model.ledger()
    led = ledger_of(load_inputs(spark, folder))
    return (venda, mov, rec, xmlt), led, model


def live_keys(venda):
    return {k for k, v in venda.items() if not v["cancelado"]}


def test_daily_sales(case):
    (venda, _, _, _), led, _ = case
    acc = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0), Decimal(0)])
    for k, v in venda.items():
        if v["cancelado"]:
            continue
        a = acc[(k[0], k[1], v["data"].date())]
        a[0] += 1
        for i, c in enumerate(["valor", "desconto", "estadual", "federal"], start=1):
            a[i] += v[c] or 0
    want = bag((*k, *a) for k, a in acc.items())
    assert bag(rp.daily_sales_by_company(led.headers).collect()) == want


def test_tender_mix(case):
    (venda, _, rec, _), led, _ = case
    live = live_keys(venda)
    acc = defaultdict(lambda: [0, Decimal(0)])
    for (key, _), p in rec.items():
        if key in live:
            a = acc[(key[0], key[1], p["data"], p["descricaofin"])]
            a[0] += 1
            a[1] += p["valor"]
    want = bag((*k, *a) for k, a in acc.items())
    assert bag(rp.tender_mix_daily(led.payments, led.headers).collect()) == want


def test_gross_margin(case):
    (venda, mov, _, _), led, _ = case
    live = live_keys(venda)
    acc = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0)])
    for (key, _), m in mov.items():
        if key not in live:
            continue
        a = acc[(key[0], m["idgrupo"])]
        a[0] += 1
        a[1] += m["subtotal"]
        if m["compra"] is not None:
            a[2] += m["subtotal"]
            a[3] += m["compra"] * m["qtd"]
    want = bag((*k, a[0], a[1], a[2], a[3], a[2] - a[3]) for k, a in acc.items())
    assert bag(rp.gross_margin_by_group(led.lines, led.headers).collect()) == want


def test_number_gaps(case):
    (venda, _, _, _), led, _ = case
    series = defaultdict(set)
    for k in venda:
        series[(k[0], k[1], k[3])].add(int(k[4]))
    want = []
    for s, nums in series.items():
        ordered = sorted(nums)
        for a, b in zip(ordered, ordered[1:]):
            if b > a + 1:
                want.append((*s, a + 1, b - 1, b - a - 1))
    assert bag(rp.number_gaps(led.headers).collect()) == bag(want)


def test_top_products(case):
    (venda, mov, _, _), led, _ = case
    live = live_keys(venda)
    acc = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for (key, _), m in mov.items():
        if key in live:
            a = acc[(key[0], key[1], m["data"].replace(day=1), m["codproduto"])]
            a[0] += m["subtotal"]
            a[1] += m["qtd"]
    groups = defaultdict(list)
    for (t, c, month, code), (rev, qty) in acc.items():
        groups[(t, c, month)].append((rev, code, qty))
    want = []
    for g, items in groups.items():
        items.sort(key=lambda x: (-x[0], x[1]))
        for rank, (rev, code, qty) in enumerate(items[:10], start=1):
            want.append((*g, rank, code, rev, qty))
    assert bag(rp.top_products_by_company(led.lines, led.headers).collect()) == bag(want)


def test_payment_mismatch_and_line_gap(case):
    (venda, mov, rec, _), led, _ = case
    paid = defaultdict(Decimal)
    for (key, _), p in rec.items():
        paid[key] += p["valor"]
    want = [(*k, v["valor"], paid[k], None if v["valor"] is None else paid[k] - v["valor"])
            for k, v in venda.items()
            if not v["cancelado"] and (v["valor"] is None or v["valor"] != paid[k])]
    assert bag(rp.payment_total_mismatch(led.headers, led.payments).collect()) == bag(want)
    n, tot = defaultdict(int), defaultdict(Decimal)
    for (key, _), m in mov.items():
        n[key] += 1
        tot[key] += m["subtotal"]
    want = [(*k, v["subtotal"], n[k], tot[k],
             None if v["subtotal"] is None else v["subtotal"] - tot[k])
            for k, v in venda.items()
            if not v["cancelado"] and (v["subtotal"] is None or v["subtotal"] != tot[k])]
    assert bag(rp.header_line_gap(led.headers, led.lines).collect()) == bag(want)


def test_tax_reconciliation(case):
    (venda, mov, _, _), led, _ = case
    icms, fed, any_icms, any_fed, has = (defaultdict(Decimal), defaultdict(Decimal),
                                         set(), set(), set())
    for (key, _), m in mov.items():
        has.add(key)
        if m["vlricms"] is not None:
            icms[key] += m["vlricms"]
            any_icms.add(key)
        if m["vlrpis"] is not None and m["vlrcofins"] is not None:
            fed[key] += m["vlrpis"] + m["vlrcofins"]
            any_fed.add(key)
    want = []
    for k, v in venda.items():
        if v["cancelado"] or k not in has:
            continue
        li = icms[k] if k in any_icms else None
        lf = fed[k] if k in any_fed else None
        want.append((*k, v["estadual"], li,
                     None if li is None or v["estadual"] is None else v["estadual"] - li,
                     v["federal"], lf,
                     None if lf is None or v["federal"] is None else v["federal"] - lf))
    assert bag(rp.tax_reconciliation(led.headers, led.lines).collect()) == bag(want)


def test_archive_reports(case):
    (venda, _, _, xmlt), led, _ = case
    counts = Counter((k[0], k[1], a["status"]) for k, a in xmlt.items())
    assert bag(rp.authorization_status_counts(led.archive).collect()) == bag(
        (*k, n) for k, n in counts.items())
    want = [(*k, v["data"], v["valor"], v["canrejeicao"], xmlt[k]["datanf"])
            for k, v in venda.items() if v["cancelado"]]
    assert bag(rp.cancelled_sales_report(led.headers, led.archive).collect()) == bag(want)


def test_basket_sizes(case):
    (venda, mov, _, _), led, _ = case
    n = Counter(key for (key, _) in mov)
    sizes = Counter((k[0], k[1], n.get(k, 0)) for k, v in venda.items() if not v["cancelado"])
    assert bag(rp.basket_size_distribution(led.headers, led.lines).collect()) == bag(
        (*k, c) for k, c in sizes.items())


def test_distinct_products_and_heavy_hitters(case):
    (venda, mov, _, _), led, _ = case
    live = live_keys(venda)
    products = defaultdict(set)
    lines = Counter()
    for (key, _), m in mov.items():
        if key in live:
            products[(key[0], key[1], m["data"].replace(day=1))].add(m["codproduto"])
            lines[(key[0], m["codproduto"])] += 1
    got = {(r.tenant, r.idempresa, r.month): r.products
           for r in rp.distinct_products_approx(led.lines, led.headers).collect()}
    for k, codes in products.items():
        exact = len(codes)
        assert got[k] == exact if exact < 100 else abs(got[k] - exact) <= 0.05 * exact
    total = sum(lines.values())
    hh = {(r.tenant, r.codproduto): r.lines
          for r in rp.heavy_hitter_products(led.lines, led.headers, total).collect()}
    for p, c in lines.items():
        if c > 0.001 * total:
            assert p in hh
        if c < 0.0005 * total:
            assert p not in hh
    assert all(abs(v - lines[p]) <= 0.0005 * total for p, v in hh.items())


def test_pair_affinity_is_exact(case, spark):
    (venda, mov, _, _), led, _ = case
    from razao.plans import reports as plans_reports
    live = live_keys(venda)
    baskets = defaultdict(set)
    for (key, _), m in mov.items():
        if key in live:
            baskets[key].add(m["codproduto"])
    pairs = defaultdict(Counter)
    for key, codes in baskets.items():
        for a, b in combinations(sorted(codes), 2):
            pairs[key[0]][(a, b)] += 1
    want = []
    for tenant, cnt in pairs.items():
        ranked = sorted(cnt.items(), key=lambda x: (-x[1], x[0][0], x[0][1]))[:20]
        want += [(tenant, i, a, b, n) for i, ((a, b), n) in enumerate(ranked, start=1)]
    _, _, folder_model = case
    got = plans_reports.product_pair_affinity(spark, folder_model.data_dir)
    assert bag(got.collect()) == bag(want)


def test_line_groupings(case):
    (venda, mov, _, _), led, _ = case
    live = live_keys(venda)
    ncm = defaultdict(lambda: [0, Decimal(0), None, None, None])
    cfop = defaultdict(lambda: [0, Decimal(0)])
    price = defaultdict(list)

    def add(a, i, v):
        if v is not None:
            a[i] = v if a[i] is None else a[i] + v
    for (key, _), m in mov.items():
        if key not in live:
            continue
        month = m["data"].replace(day=1)
        a = ncm[(key[0], m["ncm"], month)]
        a[0] += 1
        a[1] += m["subtotal"]
        add(a, 2, m["vlricms"])
        add(a, 3, m["vlrpis"])
        add(a, 4, m["vlrcofins"])
        c = cfop[(key[0], key[1], month, m["cfop"])]
        c[0] += 1
        c[1] += m["subtotal"]
        price[(key[0], key[1], m["codproduto"], m["data"])].append(m["venda"])
    assert bag(rp.tax_by_ncm_monthly(led.lines, led.headers).collect()) == bag(
        (*k, *a) for k, a in ncm.items())
    assert bag(rp.sales_by_cfop(led.lines, led.headers).collect()) == bag(
        (*k, *a) for k, a in cfop.items())
    assert bag(rp.unit_price_history(led.lines, led.headers).collect()) == bag(
        (*k, len(v), min(v), max(v), min(v) != max(v)) for k, v in price.items())


def test_header_groupings(case):
    (venda, _, _, xmlt), led, _ = case
    series = defaultdict(list)
    hours = defaultdict(lambda: [0, Decimal(0)])
    for k, v in venda.items():
        series[(k[0], k[1], k[3])].append((v, int(k[4])))
        if not v["cancelado"]:
            h = hours[(k[0], k[1], v["data"].hour)]
            h[0] += 1
            h[1] += v["valor"] or 0
    want = [(*s, sum(not v["cancelado"] for v, _ in rows), sum(v["cancelado"] for v, _ in rows),
             min(n for _, n in rows), max(n for _, n in rows),
             min(v["data"] for v, _ in rows), max(v["data"] for v, _ in rows))
            for s, rows in series.items()]
    assert bag(rp.terminal_series_activity(led.headers).collect()) == bag(want)
    assert bag(rp.hourly_sales_profile(led.headers).collect()) == bag(
        (*k, *a) for k, a in hours.items())
    backlog = defaultdict(list)
    for k, a in xmlt.items():
        if a["status"] == "9":
            backlog[(k[0], k[1])].append(a["datanf"])
    assert bag(rp.contingency_backlog(led.archive).collect()) == bag(
        (*k, len(v), min(v), max(v)) for k, v in backlog.items())


def test_latency_quantiles_within_rank_bounds(case, spark):
    from datetime import datetime as dt
    from razao.plans import quality
    _, _, model = case
    delays = defaultdict(list)
    for seq, tenant, idempresa in model.routed:
        e, xml, kind, root, _ = model.docs[seq]
        if model.reason(seq, tenant) is None and kind in ("sale_wrapped", "sale_bare"):
            from tests.row_model import child, sale_inf, text
            dh = text(child(sale_inf(kind, root), "ide"), "dhEmi")
            issued = dt.fromisoformat(dh.replace("Z", "+00:00"))
            delays[(tenant, idempresa)].append((e.polled_at.to_pydatetime() - issued)
                                               .total_seconds())
    got = {(r.tenant, r.idempresa): r for r in
           quality.feed_latency_quantiles(spark, model.data_dir).collect()}
    assert set(got) == set(delays)
    import math
    for k, values in delays.items():
        values.sort()
        n = len(values)
        assert got[k].events == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] - 1e-6 <= v <= values[hi - 1] + 1e-6
