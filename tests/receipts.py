"""Builders of small receipt documents and input tables for tests.

All identities (tax ids, keys, names) are made up for the tests.
"""

from __future__ import annotations

import base64
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import SparkSession

from razao import schemas
from razao.sources.tables import Inputs

TENANT = "DB-SL-TEST"
CNPJ = "11222333000181"  # made up for the tests
REMOTE = 9001
KEY44 = "26200711222333000181650020000008421000000010"  # made up, not a valid check digit


def item(n, code, qcom="1.0000", vun="3.1000000000", vprod="3.10", cfop="5102", n_attr=True):
    attr = f' nItem="{n}"' if n_attr else ""
    return (f"<det{attr}><prod><cProd>{code}</cProd><CFOP>{cfop}</CFOP><qCom>{qcom}</qCom>"
            f"<vUnCom>{vun}</vUnCom><vProd>{vprod}</vProd></prod></det>")


def totals(vnf="20.50", vicms="3.69", vpis="0.34", vcofins="1.56", vdesc="0.00",
           vprod="20.50", vbc="20.50"):
    parts = {"vBC": vbc, "vICMS": vicms, "vProd": vprod, "vDesc": vdesc, "vPIS": vpis,
             "vCOFINS": vcofins, "vNF": vnf}
    body = "".join(f"<{k}>{v}</{k}>" for k, v in parts.items() if v is not None)
    return f"<total><ICMSTot>{body}</ICMSTot></total>"


def pag(*tenders):
    return "<pag>" + "".join(f"<detPag><tPag>{t}</tPag><vPag>{v}</vPag></detPag>"
                             for t, v in tenders) + "</pag>"


def sale(nnf="842", serie="4", dh="2021-05-18T08:31:47-03:00", items=None, tot=None,
         pays=None, prot=("100", "Autorizado o uso da NF-e"), wrapped=True, key=KEY44,
         issuer=CNPJ):
    items = items if items is not None else (
        item(1, "0000000000042") + item(2, "0000000000042", "12.0000", "1.4500000000", "17.40"))
    tot = tot if tot is not None else totals()
    pays = pays if pays is not None else pag(("01", "20.50"))
    inf = (f'<infNFe versao="4.00" Id="NFe{key}"><ide><serie>{serie}</serie><nNF>{nnf}</nNF>'
           f"<dhEmi>{dh}</dhEmi></ide><emit><CNPJ>{issuer}</CNPJ></emit>{items}{tot}{pays}"
           f"</infNFe>")
    if not wrapped:
        return f'<NFe xmlns="http://www.portalfiscal.inf.br/nfe">{inf}</NFe>'
    protocol = ""
    if prot is not None:
        protocol = (f"<protNFe><infProt><cStat>{prot[0]}</cStat><xMotivo>{prot[1]}</xMotivo>"
                    f"</infProt></protNFe>")
    return (f'<nfeProc versao="4.00" xmlns="http://www.portalfiscal.inf.br/nfe"><NFe>{inf}</NFe>'
            f"{protocol}</nfeProc>")


def void(nini="842", nfin=None, serie="4", dh="2021-05-19T10:15:00-03:00"):
    nfin = nfin or nini
    return (f'<ProcInutNFe><retInutNFe><infInut Id="ID2620000000000000016500200000084200000061'
            f'7"><serie>{serie}</serie><nNFIni>{nini}</nNFIni><nNFFin>{nfin}</nNFFin>'
            f"<dhRecbto>{dh}</dhRecbto></infInut></retInutNFe></ProcInutNFe>")


def b64(text: str | bytes) -> str:
    raw = text.encode("utf-8") if isinstance(text, str) else text
    return base64.b64encode(raw).decode("ascii")


def inputs_for(spark: SparkSession, payloads: list, products=None, profiles=None) -> Inputs:
    """Inputs with one company and terminal, and one envelope per payload, in order."""
    products = products if products is not None else [
        (TENANT, 1, "0000000000042", "PÃO DE QUEIJO", "UN", Decimal("1.50"), 7)]
    profiles = profiles if profiles is not None else [
        (TENANT, 1, "5102", "00", "01", Decimal("18.0000"), Decimal("1.6500"),
         Decimal("7.6000"), "21041011", None)]
    polled = datetime(2021, 5, 18, 12, 0, tzinfo=timezone.utc)
    envelopes = []
    for i, p in enumerate(payloads, start=1):
        nfce = p if (p is None or not p.lstrip().startswith("<")) else b64(p)
        envelopes.append((i, f"env{i:04d}", "authorized", REMOTE, polled, nfce))

    def frame(rows, ddl):
        return spark.createDataFrame(rows, ddl)
    return Inputs(
        tenants=frame([(TENANT, False), ("DB-SL-TEMPLATE", True)], schemas.TENANTS),
        empresa=frame([(TENANT, 5, CNPJ)], schemas.EMPRESA),
        configcaixa=frame([(TENANT, 5, "001", "SN1", 3)], schemas.CONFIGCAIXA),
        company_directory=frame([(CNPJ, REMOTE)], schemas.COMPANY_DIRECTORY),
        produto=frame(products, schemas.PRODUTO),
        produtoimp=frame(profiles, schemas.PRODUTOIMP),
        envelopes=frame(envelopes, schemas.ENVELOPES),
        ack_log=frame([], schemas.ACK_LOG),
    )
