"""A row-at-a-time model of the ledger rules, for testing the Spark jobs.

It shares no code with the library: payloads are decoded with Python's
``base64``, parsed with ``xml.etree``, and the ledger is built by applying
upserts one envelope at a time in ``seq`` order, statement by statement, as
the back office does. Slow, but independent and easy to read.
"""

from __future__ import annotations

import base64
import binascii
import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

import pandas as pd

B64 = re.compile(r"[A-Za-z0-9+/]*={0,2}")
DOT_DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")
DIGITS = re.compile(r"[0-9]+")
INT = re.compile(r"[+-]?[0-9]+")
DT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})")


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def decode(nfce):
    if nfce is None or not B64.fullmatch(nfce) or len(nfce) % 4:
        return None
    try:
        return base64.b64decode(nfce, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError):
        return None


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def child(elem, name):
    if elem is None:
        return None
    for c in elem:
        if local(c.tag) == name:
            return c
    return None


def children(elem, name):
    return [] if elem is None else [c for c in elem if local(c.tag) == name]


def text(elem, name):
    c = child(elem, name)
    if c is None:
        return None
    return c.text or ""


def attr(elem, name):
    if elem is None:
        return None
    for k, v in elem.attrib.items():
        if local(k) == name:
            return v
    return None


def dot_dec(v, p, s):
    if v is None or not DOT_DEC.fullmatch(v):
        return None
    try:
        d = Decimal(v).quantize(Decimal(1).scaleb(-s))
    except InvalidOperation:
        return None
    if len(d.as_tuple().digits) > p and abs(d) >= Decimal(10) ** (p - s):
        return None
    return d


def real_dt(v):
    if v is None or not DT.fullmatch(v):
        return False
    try:
        datetime.strptime(v[:19], "%Y-%m-%dT%H:%M:%S")
        return True
    except ValueError:
        return False


def pad(v, width):
    return str(int(v)).rjust(width, "0")[-width:]


TOTALS = ["vNF", "vICMS", "vPIS", "vCOFINS", "vDesc", "vProd", "vBC"]


def parse(xml):
    """(kind, root element) or (None, None) when malformed."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None, None
    name = local(root.tag)
    if name == "nfeProc" and child(root, "NFe") is not None:
        return "sale_wrapped", root
    if name == "NFe":
        return "sale_bare", root
    if name == "ProcInutNFe":
        return "void", root
    return "unknown", root


def sale_inf(kind, root):
    return child(child(root, "NFe"), "infNFe") if kind == "sale_wrapped" else child(root, "infNFe")


def doc_reason(xml, kind, root):
    if xml is None:
        return "bad_payload"
    if kind is None:
        return "malformed_xml"
    if kind == "unknown":
        return "unknown_root"
    if kind == "void":
        inut = child(child(root, "retInutNFe"), "infInut")
        if inut is None:
            return "missing_field"
        n, s = text(inut, "nNFIni"), text(inut, "serie")
        if not (n and DIGITS.fullmatch(n) and s and DIGITS.fullmatch(s)
                and real_dt(text(inut, "dhRecbto"))):
            return "bad_value"
        return None
    inf = sale_inf(kind, root)
    ide = child(inf, "ide")
    dets = children(inf, "det")
    tot = child(child(inf, "total"), "ICMSTot")
    pags = children(inf, "pag")
    if (inf is None or attr(inf, "Id") is None or ide is None or not dets
            or any(child(d, "prod") is None for d in dets) or tot is None or not pags
            or any(not children(p, "detPag") for p in pags)):
        return "missing_field"
    n, s = text(ide, "nNF"), text(ide, "serie")
    bad = not (n and DIGITS.fullmatch(n) and s and DIGITS.fullmatch(s)) \
        or not real_dt(text(ide, "dhEmi"))
    for d in dets:
        p = child(d, "prod")
        if (dot_dec(text(p, "qCom"), 15, 4) is None or dot_dec(text(p, "vUnCom"), 21, 10) is None
                or dot_dec(text(p, "vProd"), 15, 2) is None):
            bad = True
        if len(dets) >= 2:
            it = attr(d, "nItem")
            if it is None or not INT.fullmatch(it) or abs(int(it)) > 2**31 - 1:
                bad = True
    for p in pags:
        for t in children(p, "detPag"):
            if dot_dec(text(t, "vPag"), 15, 2) is None:
                bad = True
    for name in TOTALS:
        v = text(tot, name)
        if v is not None and dot_dec(v, 15, 2) is None:
            bad = True
    return "bad_value" if bad else None


class Model:
    """Loads a data folder and replays the envelopes."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        t = {n: read(data_dir, n) for n in ["tenants", "empresa", "configcaixa",
                                            "company_directory", "produto", "produtoimp",
                                            "envelopes", "ack_log"]}
        self.t = t
        ten = t["tenants"]
        selected = set(ten[(~ten.datistemplate) & ten.datname.str.startswith("DB-SL-")].datname)
        cc = t["configcaixa"]
        term = cc[(cc.equipamento == 3) & cc.tenant.isin(selected)]
        emp = t["empresa"]
        companies = term.merge(emp, left_on=["tenant", "idempresa"], right_on=["tenant", "id"])
        companies = companies[["tenant", "idempresa", "cnpj"]].drop_duplicates()
        routes = companies.merge(t["company_directory"], on="cnpj")
        self.routes = defaultdict(set)
        for r in routes.itertuples():
            self.routes[r.remote_id].add((r.tenant, int(r.idempresa)))
        prod = t["produto"]
        imp = t["produtoimp"].rename(columns={"idproduto": "id"})
        self.catalog = prod.merge(imp, on=["tenant", "id"], how="left")
        counts = self.catalog.groupby(["tenant", "codproduto"]).size()
        self.catalog_rows = counts.to_dict()
        self.catalog_by_code = {k: g for k, g in self.catalog.groupby(["tenant", "codproduto"])}
        env = t["envelopes"].drop_duplicates("seq").sort_values("seq")
        self.docs = {}
        self.routed = []
        for e in env.itertuples():
            xml = decode(e.nfce)
            kind, root = parse(xml) if xml is not None else (None, None)
            self.docs[e.seq] = (e, xml, kind, root, doc_reason(xml, kind, root))
            for tenant, idempresa in sorted(self.routes.get(e.remote_id, ())):
                self.routed.append((e.seq, tenant, idempresa))

    def reason(self, seq, tenant):
        e, xml, kind, root, reason = self.docs[seq]
        if reason is None and kind in ("sale_wrapped", "sale_bare"):
            inf = sale_inf(kind, root)
            for d in children(inf, "det"):
                code = text(child(d, "prod"), "cProd")
                if self.catalog_rows.get((tenant, code), 0) > 1:
                    return "ambiguous_product"
        return reason

    def gate(self) -> dict:
        out = {}
        for seq, tenant, idempresa in self.routed:
            out[(seq, tenant, idempresa)] = (self.docs[seq][2], self.reason(seq, tenant))
        return out

    def ledger(self):
        """Replay accepted events in seq order with statement-level upserts."""
        venda, mov, rec, xmlt = {}, {}, {}, {}
        for seq, tenant, idempresa in self.routed:
            if self.reason(seq, tenant) is not None:
                continue
            e, xml, kind, root, _ = self.docs[seq]
            if kind == "void":
                inut = child(child(root, "retInutNFe"), "infInut")
                n = text(inut, "nNFIni")
                key = (tenant, idempresa, pad(n, 6), pad(text(inut, "serie"), 3), n)
                dh = text(inut, "dhRecbto")
                row = dict(data=datetime.strptime(dh[:19], "%Y-%m-%dT%H:%M:%S"), cfop="5102",
                           valor=Decimal("0.00"), subtotal=Decimal("0.00"),
                           desconto=Decimal("0.00"), estadual=Decimal("0.00"),
                           federal=Decimal("0.00"), basecalcicms=Decimal("0.00"),
                           cancelado=True, canrejeicao=True)
                if key in venda:
                    venda[key]["cancelado"] = True
                else:
                    venda[key] = row
                for k in [k for k in mov if k[0] == key]:
                    mov[k]["cancelado"] = False
                for k in [k for k in rec if k[0] == key]:
                    del rec[k]
                ident = attr(inut, "Id")
                xmlt[key] = dict(datanf=row["data"], chave=ident[3:47].strip(), status="102",
                                 motivo="Inutilizacao de numero homologado", nfxml=e.nfce)
                continue
            inf = sale_inf(kind, root)
            ide = child(inf, "ide")
            n = text(ide, "nNF")
            key = (tenant, idempresa, pad(n, 6), pad(text(ide, "serie"), 3), n)
            dh = text(ide, "dhEmi")
            tot = child(child(inf, "total"), "ICMSTot")
            dets = children(inf, "det")

            def dec(name):
                v = text(tot, name)
                return None if v is None else dot_dec(v, 15, 2)
            pis, cof = dec("vPIS"), dec("vCOFINS")
            row = dict(data=datetime.strptime(dh[:19], "%Y-%m-%dT%H:%M:%S"),
                       cfop=text(child(dets[0], "prod"), "CFOP"),
                       valor=dec("vNF"), subtotal=dec("vProd"), desconto=dec("vDesc"),
                       estadual=dec("vICMS"),
                       federal=None if pis is None or cof is None else pis + cof,
                       basecalcicms=dec("vBC"), cancelado=False, canrejeicao=False)
            if key in venda:
                venda[key]["cancelado"] = False
            else:
                venda[key] = row
            day = date.fromisoformat(dh[:10])
            hour = dh[11:19]
            for d in dets:
                p = child(d, "prod")
                item = 1 if len(dets) == 1 else int(attr(d, "nItem"))
                code = text(p, "cProd")
                match = self.catalog_by_code.get((tenant, code))
                if match is None:
                    continue
                c = match.iloc[0]
                vprod = dot_dec(text(p, "vProd"), 15, 2)

                def tax(rate):
                    return None if pd.isna(rate) else Decimal(rate) * vprod * Decimal("0.01")
                k2 = (key, item)
                if k2 in mov:
                    mov[k2]["cancelado"] = False
                else:
                    mov[k2] = dict(data=day, hora=hour, codproduto=code,
                                   qtd=dot_dec(text(p, "qCom"), 15, 4),
                                   venda=dot_dec(text(p, "vUnCom"), 21, 10), subtotal=vprod,
                                   vlricms=tax(c.aliquotaicms), vlrpis=tax(c.aliquotapis),
                                   vlrcofins=tax(c.aliquotacofins), cancelado=False,
                                   compra=None if pd.isna(c.compra) else Decimal(c.compra),
                                   idgrupo=None if pd.isna(c.codgrupo) else int(c.codgrupo),
                                   cfop=None if pd.isna(c.cfopvenda) else c.cfopvenda,
                                   ncm=None if pd.isna(c.ncm) else c.ncm)
            tenders = [t for pg in children(inf, "pag") for t in children(pg, "detPag")]
            for i, t in enumerate(tenders):
                k2 = (key, i + 1)
                vpag = dot_dec(text(t, "vPag"), 15, 2)
                if k2 in rec:
                    rec[k2]["valor"] = vpag
                else:
                    cash = text(t, "tPag") == "01"
                    rec[k2] = dict(idfinalizadora=1 if cash else 2,
                                   descricaofin="Dinheiro" if cash else "POS",
                                   data=day, hora=hour, valor=vpag)
            prot = child(child(root, "protNFe"), "infProt") if kind == "sale_wrapped" else None
            xmlt[key] = dict(datanf=row["data"], chave=attr(inf, "Id")[3:47],
                             status=text(prot, "cStat") or "9",
                             motivo=text(prot, "xMotivo") or "Emissão em Contingência",
                             nfxml=e.nfce)
        return venda, mov, rec, xmlt
