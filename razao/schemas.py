"""Declared schemas: input tables, the receipt document, and ledger columns.

Codes and numbers that are written with leading zeros stay text. Money is
``decimal(15,2)``, quantities ``decimal(15,4)``, unit prices
``decimal(21,10)``, tax rates ``decimal(7,4)`` and unrounded line taxes
``decimal(26,8)``.
"""

from __future__ import annotations

# ---------------------------------------------------------------- input tables

TENANTS = "datname string, datistemplate boolean"
EMPRESA = "tenant string, id bigint, cnpj string"
CONFIGCAIXA = ("tenant string, idempresa bigint, caixa string, serial string, "
               "equipamento int")
COMPANY_DIRECTORY = "cnpj string, remote_id bigint"
PRODUTO = ("tenant string, id bigint, codproduto string, descricao string, "
           "unidade string, compra decimal(15,2), codgrupo int")
PRODUTOIMP = ("tenant string, idproduto bigint, cfopvenda string, csticms string, "
              "cstpiscofins string, aliquotaicms decimal(7,4), aliquotapis decimal(7,4), "
              "aliquotacofins decimal(7,4), ncm string, cest string")
ENVELOPES = ("seq bigint, envelope_id string, feed string, remote_id bigint, "
             "polled_at timestamp, nfce string")
ACK_LOG = "envelope_id string, feed string, acked_at timestamp"

INPUT_TABLES = {
    "tenants": TENANTS,
    "empresa": EMPRESA,
    "configcaixa": CONFIGCAIXA,
    "company_directory": COMPANY_DIRECTORY,
    "produto": PRODUTO,
    "produtoimp": PRODUTOIMP,
    "envelopes": ENVELOPES,
    "ack_log": ACK_LOG,
}

# A landed feed response: {"dados": [{"id": ..., "nfce": ...}, ...]}.
FEED_RESPONSE = "dados array<struct<id: string, nfce: string>>"

# ------------------------------------------------------------ document schema
# One from_xml schema covers the three document roots. Every leaf is text so
# that '0012' stays '0012'; attributes carry a '_' prefix. Only the fields the
# ledger reads are declared: from_xml does not prune, so a wider schema costs
# parse time on every document.

_INF_NFE = (
    "struct<"
    "_Id: string, "
    "ide: struct<dhEmi: string, nNF: string, serie: string>, "
    "emit: struct<CNPJ: string>, "
    "det: array<struct<_nItem: string, "
    "prod: struct<cProd: string, CFOP: string, qCom: string, vUnCom: string, vProd: string>>>, "
    "total: struct<ICMSTot: struct<vNF: string, vICMS: string, vPIS: string, vCOFINS: string, "
    "vDesc: string, vProd: string, vBC: string>>, "
    "pag: array<struct<detPag: array<struct<tPag: string, vPag: string>>>>"
    ">"
)

DOCUMENT = (
    "struct<"
    f"NFe: struct<infNFe: {_INF_NFE}>, "
    "protNFe: struct<infProt: struct<cStat: string, xMotivo: string>>, "
    f"infNFe: {_INF_NFE}, "
    "retInutNFe: struct<infInut: struct<_Id: string, dhRecbto: string, nNFIni: string, serie: string>>, "
    "evento: array<struct<infEvento: array<struct<chNFe: string, tpEvento: string>>>>, "
    "_corrupt_record: string"
    ">"
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "attributePrefix": "_",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}

# ------------------------------------------------------------------ ledger
SALE_KEY = ["tenant", "idempresa", "documento", "caixa", "numccf"]

HEADER_VALUES = ("data timestamp_ntz, cfop string, valor decimal(15,2), subtotal decimal(15,2), "
                 "desconto decimal(15,2), estadual decimal(15,2), federal decimal(15,2), "
                 "basecalcicms decimal(15,2), cancelado boolean, canrejeicao boolean")
KEY_COLUMNS = "tenant string, idempresa bigint, documento string, caixa string, numccf string"

HEADER_LEDGER = f"{KEY_COLUMNS}, {HEADER_VALUES}"
HEADER_EVENT = f"seq bigint, {KEY_COLUMNS}, {HEADER_VALUES}"

LINE_VALUES = ("data date, hora string, codproduto string, descricao string, unidade string, "
               "qtd decimal(15,4), venda decimal(21,10), subtotal decimal(15,2), "
               "compra decimal(15,2), idgrupo int, cfop string, sticms string, "
               "stpiscofins string, ncm string, cest string, aliicms decimal(7,4), "
               "alipis decimal(7,4), alicofins decimal(7,4), vlricms decimal(26,8), "
               "vlrpis decimal(26,8), vlrcofins decimal(26,8), cancelado boolean")
LINE_LEDGER = f"{KEY_COLUMNS}, item int, {LINE_VALUES}"
LINE_EVENT = (f"seq bigint, tenant string, idempresa bigint, pos int, documento string, "
              f"caixa string, numccf string, item int, {LINE_VALUES}")

PAYMENT_VALUES = ("idfinalizadora int, descricaofin string, data date, hora string, "
                  "valor decimal(15,2), troco decimal(15,2), tef int, nsu string, rede string, "
                  "msg string, nrparcelas int, origem int")
PAYMENT_LEDGER = f"{KEY_COLUMNS}, ntef int, {PAYMENT_VALUES}"
PAYMENT_EVENT = (f"seq bigint, {KEY_COLUMNS}, ntef int, idfinalizadora int, descricaofin string, "
                 "data date, hora string, valor decimal(15,2), troco decimal(15,2), tef int, "
                 "nsu string, rede string, msg string, nrparcelas int, origem int")

ARCHIVE_VALUES = ("datanf timestamp_ntz, chave string, status string, motivo string, "
                  "nfxml string")
ARCHIVE_LEDGER = f"{KEY_COLUMNS}, {ARCHIVE_VALUES}"
ARCHIVE_EVENT = f"seq bigint, {KEY_COLUMNS}, {ARCHIVE_VALUES}"

ACKS = "feed string, envelope_id string"

# Gate reasons, in the order they are tested: the first that applies wins.
REASONS = ["bad_payload", "malformed_xml", "unknown_root", "missing_field",
           "bad_value", "ambiguous_product"]


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL column list such as ``"a int, b string"``."""
    names = []
    depth = 0
    token = ""
    for ch in ddl + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(token.strip().split()[0])
            token = ""
        else:
            token += ch
    return names
