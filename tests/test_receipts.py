"""Hand-built receipts: the golden sale, each gate reason, and event orders."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from razao.operators import gate as gt
from razao.plans.ledger import gate, ledger_of
from tests import receipts as R


def run(spark, payloads, **kw):
    inputs = R.inputs_for(spark, payloads, **kw)
    return inputs, ledger_of(inputs)


def reasons(spark, payloads, **kw):
    inputs = R.inputs_for(spark, payloads, **kw)
    rows = gt.gate_documents(gate(inputs)).orderBy("seq").collect()
    return [(r.kind, r.reason) for r in rows]


def test_golden_sale(spark):
    _, led = run(spark, [R.sale()])
    (h,) = led.headers.collect()
    assert (h.documento, h.caixa, h.numccf, h.cfop) == ("000842", "004", "842", "5102")
    assert (h.valor, h.estadual, h.federal) == (Decimal("20.50"), Decimal("3.69"), Decimal("1.90"))
    assert h.data == datetime(2021, 5, 18, 8, 31, 47) and h.cancelado is False
    lines = {r.item: r for r in led.lines.collect()}
    assert lines[1].qtd == Decimal("1.0000") and lines[1].subtotal == Decimal("3.10")
    assert lines[1].vlricms == Decimal("0.558")
    assert lines[1].vlrpis == Decimal("0.05115") and lines[1].vlrcofins == Decimal("0.2356")
    assert lines[2].qtd == Decimal("12.0000") and lines[2].vlricms == Decimal("3.132")
    assert lines[2].vlrpis == Decimal("0.2871") and lines[2].vlrcofins == Decimal("1.3224")
    (p,) = led.payments.collect()
    assert (p.ntef, p.idfinalizadora, p.descricaofin, p.valor) == (1, 1, "Dinheiro", Decimal("20.50"))
    assert (p.data, p.hora) == (date(2021, 5, 18), "08:31:47")
    (a,) = led.archive.collect()
    assert a.chave == R.KEY44 and a.status == "100"


def test_void_after_sale(spark):
    _, led = run(spark, [R.sale(), R.void()])
    (h,) = led.headers.collect()
    assert h.cancelado is True and h.canrejeicao is False and h.valor == Decimal("20.50")
    assert led.lines.count() == 2
    assert led.payments.count() == 0
    (a,) = led.archive.collect()
    assert a.status == "102" and a.motivo == "Inutilizacao de numero homologado"


def test_void_then_sale_keeps_zero_amounts(spark):
    _, led = run(spark, [R.void(), R.sale()])
    (h,) = led.headers.collect()
    assert h.cancelado is False and h.canrejeicao is True and h.valor == Decimal("0.00")
    assert led.payments.count() == 1
    (a,) = led.archive.collect()
    assert a.status == "100"


def test_sale_void_resend(spark):
    resend = R.sale(pays=R.pag(("03", "26.06")))
    _, led = run(spark, [R.sale(), R.void(), resend])
    (h,) = led.headers.collect()
    assert h.cancelado is False and h.canrejeicao is False
    (p,) = led.payments.collect()
    assert (p.descricaofin, p.valor) == ("POS", Decimal("26.06"))


def test_resend_updates_amount_but_not_type(spark):
    resend = R.sale(pays=R.pag(("03", "26.06")))
    _, led = run(spark, [R.sale(), resend])
    (p,) = led.payments.collect()
    assert (p.idfinalizadora, p.valor) == (1, Decimal("26.06"))


def test_void_without_sale_creates_cancelled_zero_header(spark):
    _, led = run(spark, [R.void(nini="700", nfin="705")])
    (h,) = led.headers.collect()
    assert (h.numccf, h.cancelado, h.canrejeicao, h.cfop) == ("700", True, True, "5102")
    assert led.archive.count() == 1 and led.lines.count() == 0


def test_contingency_defaults_and_accents(spark):
    _, led = run(spark, [R.sale(nnf="1", prot=("", "")), R.sale(nnf="2", wrapped=False),
                         R.sale(nnf="3", prot=("150", "Autorizado fora de prazo ção"))])
    got = {r.numccf: (r.status, r.motivo) for r in led.archive.collect()}
    assert got["1"] == ("9", "Emissão em Contingência")
    assert got["2"] == ("9", "Emissão em Contingência")
    assert got["3"] == ("150", "Autorizado fora de prazo ção")


def test_gate_reasons(spark):
    # The broken payloads below (bad base64, Latin-1 bytes, truncated or
    # trailing XML, bad values) are made up for the test.
    latin1 = R.b64(R.sale().replace("Autorizado", "Autorização").encode("latin-1"))
    payloads = [
        "not base64!",                                   # bad_payload
        latin1,                                          # bad_payload: not UTF-8
        R.sale()[:-40],                                  # malformed_xml: truncated
        R.sale() + "<extra/>",                           # malformed_xml: second root
        "<!-- reply --><nfeResultMsg><status>0</status></nfeResultMsg>",  # unknown_root
        R.sale(pays=""),                                 # missing_field: no pag
        R.sale(items=""),                                # missing_field: no det
        R.sale(pays="<pag></pag>"),                      # missing_field: pag without detPag
        R.sale(nnf="abc"),                               # bad_value
        R.sale(dh="2020-02-30T10:00:00-03:00"),          # bad_value: impossible date
        R.sale(items=R.item(1, "0000000000042", vun="2,29")),  # bad_value: comma decimal
        R.sale(pays=R.pag(("01", "NaN"))),               # bad_value
        R.sale(tot=R.totals(vicms="abc")),               # bad_value: total present, unreadable
        R.sale(),                                        # accepted
    ]
    got = reasons(spark, payloads)
    assert [r for _, r in got] == [
        "bad_payload", "bad_payload", "malformed_xml", "malformed_xml", "unknown_root",
        "missing_field", "missing_field", "missing_field", "bad_value", "bad_value",
        "bad_value", "bad_value", "bad_value", None]
    assert got[4][0] == "unknown" and got[0][0] is None and got[-1][0] == "sale_wrapped"


def test_ambiguous_product(spark):
    products = [(R.TENANT, 1, "0000000000042", "A", "UN", None, 1),
                (R.TENANT, 2, "0000000000042", "B", "UN", None, 1)]
    assert reasons(spark, [R.sale()], products=products) == [("sale_wrapped", "ambiguous_product")]


def test_missing_pis_gives_null_federal(spark):
    _, led = run(spark, [R.sale(tot=R.totals(vpis=None))])
    assert led.headers.first().federal is None


def test_single_item_numbered_one_and_duplicate_numbers(spark):
    single = R.sale(nnf="1", items=R.item(3, "0000000000042"))
    dup = R.sale(nnf="2", items=R.item(1, "9999") + R.item(1, "0000000000042", vprod="5.00")
                 + R.item(1, "0000000000042", vprod="7.00"))
    _, led = run(spark, [single, dup])
    got = {(r.numccf, r.item): r.subtotal for r in led.lines.collect()}
    assert got == {("1", 1): Decimal("3.10"), ("2", 1): Decimal("5.00")}


def test_unknown_products_keep_header(spark):
    _, led = run(spark, [R.sale(items=R.item(1, "777") + R.item(2, "778"))])
    assert led.headers.count() == 1 and led.lines.count() == 0
    assert led.payments.count() == 1 and led.archive.count() == 1


def test_wrapping_numbers_stay_apart(spark):
    _, led = run(spark, [R.sale(nnf="842"), R.sale(nnf="1000842")])
    got = sorted((r.documento, r.numccf) for r in led.headers.collect())
    assert got == [("000842", "1000842"), ("000842", "842")]


def test_quote_in_code_is_plain_data(spark):
    code = "12'3"
    products = [(R.TENANT, 1, code, "X", "UN", None, 1)]
    _, led = run(spark, [R.sale(items=R.item(1, "12&apos;3"))], products=products,
                 profiles=[])
    (line,) = led.lines.collect()
    assert line.codproduto == code and line.vlricms is None


def test_split_payments_in_one_pag_and_many_pags(spark):
    one_pag = R.sale(nnf="1", pays=R.pag(("01", "1.00"), ("03", "25.05")))
    two_pags = R.sale(nnf="2", pays=R.pag(("01", "1.00")) + R.pag(("04", "25.05")))
    _, led = run(spark, [one_pag, two_pags])
    got = sorted((r.numccf, r.ntef, r.descricaofin) for r in led.payments.collect())
    assert got == [("1", 1, "Dinheiro"), ("1", 2, "POS"), ("2", 1, "Dinheiro"), ("2", 2, "POS")]


def test_namespace_prefix_and_pretty_print(spark):
    doc = R.sale().replace("<", "\n  <").replace("\n  </", "</")
    assert reasons(spark, [doc]) == [("sale_wrapped", None)]


@pytest.mark.parametrize("dh,day,hour", [("2026-03-01T21:30:00-03:00", date(2026, 3, 1), "21:30:00"),
                                         ("2026-03-01T23:59:59-05:00", date(2026, 3, 1), "23:59:59")])
def test_wall_clock_is_never_moved_through_utc(spark, dh, day, hour):
    _, led = run(spark, [R.sale(dh=dh)])
    (p,) = led.payments.collect()
    assert (p.data, p.hora) == (day, hour)


def test_access_key_fields_must_fit_their_width(spark):
    from razao.functions.fiscal import access_key_checks
    # made-up keys: model 65, series 002 / 1000, number 000000842
    key = "2620071122233300018165002000000842100000001"
    rows = [(key + "0", "2", "842"), (key + "0", "1000", "842"), (key + "0", "2", "1000000842")]
    df = spark.createDataFrame(rows, "chave string, serie string, nnf string")
    checks = access_key_checks("chave", "serie", "nnf")
    got = [r[0] for r in df.select(checks["fields_ok"]).collect()]
    assert got == [True, False, False]
