"""Payloads must hold exactly one document, whose text counts as it is."""

from __future__ import annotations

from base64 import b64encode
from xml.etree import ElementTree

from razao.functions.values import is_dot_decimal
from razao.operators.documents import cancellation_events, decode_payloads, parse_documents


# Made up for the test: small documents, some of them broken on purpose.
PAYLOADS = [
    "<NFe><infNFe/></NFe>",
    "<n:NFe xmlns:n='u'><infNFe/></n:NFe>\n<!-- end -->",
    "<résposta><a>1</a></résposta>",
    "<?xml version='1.0'?><!-- <NFe> --><NFe a='>' b=\"</NFe>\"><infNFe/></NFe >",
    "<NFe><infNFe/></NFe><!-- </NFe> -->",
    "<NFe><infNFe><a><![CDATA[</NFe>]]></a></infNFe></NFe>",
    "<NFe><?note </NFe> ?><infNFe/></NFe><?note end?>",
    "<a><a>x</a></a>",
    "<a><ab/><a/><a><a>x</a></a></a>",
    "<NFe/>",
    "<NFe a='1'/> ",
    "<NFe/><NFe></NFe>",
    "<NFe/><infNFe/>",
    "<a></a><b/><a></a>",
    "<a><a></a>",
    "<a></a></a>",
    "<NFe><infNFe/></NFe><NFe><infNFe/></NFe>",
    "<NFe><infNFe/></NFe> and <NFe><infNFe/></NFe>",
    "<NFe><infNFe/></NFe> more",
    "<NFe><infNFe></NFe>",
    "<NFe><infNFe/></NFe><![CDATA[ ]]>",
    "no markup",
]


def test_root_and_faults_agree_with_a_standard_parser(spark):
    def read(xml):
        try:
            return ElementTree.fromstring(xml).tag.rpartition("}")[2], False
        except ElementTree.ParseError:
            return None, True

    rows = spark.createDataFrame([(x, b64encode(x.encode()).decode()) for x in PAYLOADS], "text string, nfce string")
    found = {r.text: (r.root, r.malformed) for r in parse_documents(decode_payloads(rows)).collect()}
    assert found == {x: read(x) for x in PAYLOADS}


def test_cancellations_survive_an_event_without_details(spark):
    xml = ("<procEventoNFe><evento/><evento><infEvento><chNFe>7</chNFe><tpEvento>110111</tpEvento></infEvento>"
           "</evento></procEventoNFe>")
    rows = spark.createDataFrame([("t", 1, "f", "e", None, b64encode(xml.encode()).decode())],
                                 "tenant string, idempresa long, feed string, envelope_id string, "
                                 "polled_at timestamp, nfce string")
    assert [r.chave for r in cancellation_events(rows).collect()] == ["7"]


def test_line_break_after_base64_is_refused(spark):
    payload = b64encode(b"<NFe></NFe>").decode()
    rows = spark.createDataFrame([(payload,), (payload[:-1] + "\n",)], "nfce string")
    assert [r.xml is None for r in decode_payloads(rows).collect()] == [False, True]


def test_only_standard_base64_is_decoded(spark):
    # Texts made up for the test; the decoder itself takes white space and missing padding.
    texts = {"": "", "TkZl": "NFe", "TkY=": "NF", "Tg==": "N", "Tg": None, "TkZ": None, "T===": None, "Tg==Tg==": None,
             "TkZl    ": None, "Tk\nZl\r\n\t": None, "TkZlTkZ-": None, "TkZlTkZ\u00e9": None, "Tg= =": None}
    rows = decode_payloads(spark.createDataFrame([(x,) for x in texts], "nfce string"))
    assert {r.nfce: r.xml for r in rows.collect()} == texts


def test_numbers_fit_up_to_the_last_digit(spark):
    values = {"999.99": True, "9999.994": True, "9999.995": False, "99999": False, "-9999.99": True, "000000001": True,
              "1,5": False, "1e2": False, "": False, None: False}
    rows = spark.createDataFrame([(x,) for x in values], "x string").select("x", is_dot_decimal("x", 6, 2).alias("fits"))
    assert {r.x: r.fits for r in rows.collect()} == values


def test_text_keeps_its_spaces(spark):
    xml = "<nfeProc><NFe><infNFe/></NFe><protNFe><infProt><xMotivo> ok </xMotivo></infProt></protNFe></nfeProc>"
    rows = spark.createDataFrame([(b64encode(xml.encode()).decode(),)], "nfce string")
    assert parse_documents(decode_payloads(rows)).first().doc.protNFe.infProt.xMotivo == " ok "
