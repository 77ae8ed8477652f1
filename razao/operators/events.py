"""Ledger events built from accepted documents.

Each accepted routed envelope yields events for the four ledger tables:
a header (``venda``), one line per known item (``vendamov``), one payment per
tender (``vendarec``) and an archive record (``vendaxml``). Events carry the
envelope's ``seq`` so the merges can fold them in arrival order.

All builders are narrow projections or explodes of the gated documents; the
only join is the catalog lookup of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao import schemas
from razao.functions import fiscal
from razao.functions.frames import checked_broadcast, conform
from razao.functions.values import (
    local_date,
    local_time,
    padded_number,
    to_decimal,
    to_int,
    wall_clock,
)
from razao.operators.documents import SALE_KINDS
from razao.operators.gate import join_tax_profiles



def _zero2() -> Column:
    return F.lit(0).cast("decimal(15,2)")


def _hundredth() -> Column:
    return F.lit("0.01").cast("decimal(2,2)")


def _is_sale() -> Column:
    return F.col("kind").isin(*SALE_KINDS)


def sale_key_columns() -> list[Column]:
    """``documento``, ``caixa``, ``numccf`` of a sale or a void.

    ``documento`` is the number's integer value zero-padded to its rightmost
    6 digits, ``caixa`` the series' to 3, ``numccf`` the number as written.
    A void uses its first voided number ``nNFIni``.
    """
    ide = F.col("inf")["ide"]
    inut = F.col("inut")
    number = F.when(_is_sale(), ide["nNF"]).otherwise(inut["nNFIni"])
    series = F.when(_is_sale(), ide["serie"]).otherwise(inut["serie"])
    return [padded_number(number, 6).alias("documento"),
            padded_number(series, 3).alias("caixa"),
            number.alias("numccf")]


def accepted(gated: DataFrame) -> DataFrame:
    """Accepted routed envelopes, one row per ``(seq, tenant, idempresa)``."""
    return gated.where(F.col("reason").isNull())


def link_sale_ids(gated: DataFrame) -> DataFrame:
    """One stable ``idvenda`` per sale key among accepted events."""
    keys = (accepted(gated).select("tenant", "idempresa", *sale_key_columns())
            .distinct())
    return keys.withColumn("idvenda", fiscal.sale_id(*schemas.SALE_KEY))


# ------------------------------------------------------------------ headers

def sale_headers(gated: DataFrame) -> DataFrame:
    """One header event per accepted sale, before any merging.

    Amounts come from the document's totals, each null when absent;
    ``federal`` is ``vPIS + vCOFINS``, null if either is absent; ``cfop`` is the
    first item's code in document order, whatever happens to that item later.
    """
    inf = F.col("inf")
    tot = inf["total"]["ICMSTot"]
    federal = (to_decimal(tot["vPIS"], 15, 2) + to_decimal(tot["vCOFINS"], 15, 2))
    df = (accepted(gated).where(_is_sale())
          .select("seq", "tenant", "idempresa", *sale_key_columns(),
                  wall_clock(inf["ide"]["dhEmi"]).alias("data"),
                  F.get(inf["det"], 0)["prod"]["CFOP"].alias("cfop"),
                  to_decimal(tot["vNF"], 15, 2).alias("valor"),
                  to_decimal(tot["vProd"], 15, 2).alias("subtotal"),
                  to_decimal(tot["vDesc"], 15, 2).alias("desconto"),
                  to_decimal(tot["vICMS"], 15, 2).alias("estadual"),
                  federal.try_cast("decimal(15,2)").alias("federal"),
                  to_decimal(tot["vBC"], 15, 2).alias("basecalcicms"),
                  F.lit(False).alias("cancelado"),
                  F.lit(False).alias("canrejeicao")))
    return conform(df, schemas.HEADER_EVENT)


def void_headers(gated: DataFrame) -> DataFrame:
    """One cancelled, zero-valued header event per accepted void of a number.

    Only ``nNFIni`` is voided, whatever the range end.
    """
    df = (accepted(gated).where(F.col("kind") == "void")
          .select("seq", "tenant", "idempresa", *sale_key_columns(),
                  wall_clock(F.col("inut")["dhRecbto"]).alias("data"),
                  F.lit(fiscal.VOID_CFOP).alias("cfop"),
                  *[_zero2().alias(c) for c in ("valor", "subtotal", "desconto", "estadual",
                                             "federal", "basecalcicms")],
                  F.lit(True).alias("cancelado"),
                  F.lit(True).alias("canrejeicao")))
    return conform(df, schemas.HEADER_EVENT)


def header_events(gated: DataFrame) -> DataFrame:
    return sale_headers(gated).unionByName(void_headers(gated))


# -------------------------------------------------------------------- items

def explode_items(gated: DataFrame) -> DataFrame:
    """One row per ``det`` of each accepted sale, in document order.

    ``item`` is 1 on a one-item receipt whatever its ``nItem``, otherwise
    ``nItem`` as an integer. Unknown products are still listed.
    """
    inf = F.col("inf")
    exploded = (accepted(gated).where(_is_sale())
                .select("seq", "tenant", "idempresa", *sale_key_columns(),
                        local_date(inf["ide"]["dhEmi"]).alias("data"),
                        local_time(inf["ide"]["dhEmi"]).alias("hora"),
                        F.size(inf["det"]).alias("n_items"),
                        F.posexplode(inf["det"]).alias("pos", "d")))
    prod = F.col("d")["prod"]
    return exploded.select(
        "seq", "tenant", "idempresa", F.col("pos").cast("int").alias("pos"),
        "documento", "caixa", "numccf", "data", "hora",
        F.when(F.col("n_items") == 1, F.lit(1)).otherwise(to_int(F.col("d")["_nItem"]))
        .cast("int").alias("item"),
        prod["cProd"].alias("cprod"),
        prod["CFOP"].alias("cfop"),
        to_decimal(prod["qCom"], 15, 4).alias("qcom"),
        to_decimal(prod["vUnCom"], 21, 10).alias("vuncom"),
        to_decimal(prod["vProd"], 15, 2).alias("vprod"))


def join_products(items: DataFrame, produto: DataFrame) -> DataFrame:
    """Items matched to every product row of their tenant with the same code.

    Exact text match (case and leading zeros matter, nothing trimmed); the
    company is not part of the match. Unmatched items drop out.
    """
    catalog = checked_broadcast(produto.withColumnRenamed("codproduto", "cprod"))
    return (items.join(catalog, ["tenant", "cprod"], "inner")
            .select("seq", "tenant", "idempresa", "pos", "item", "id",
                    F.col("cprod").alias("codproduto"), "descricao", "unidade",
                    "compra", "codgrupo"))


def line_tax(rate: Column, amount: Column) -> Column:
    """``rate x amount x 0.01``, exact and unrounded; null when the rate is null."""
    return (rate * amount * _hundredth()).cast("decimal(26,8)")


def sale_lines(items: DataFrame, produto: DataFrame, produtoimp: DataFrame) -> DataFrame:
    """One enriched line event per item whose product is known.

    Prices and quantities come from the document; descriptions, cost, group
    and tax profile from the catalog as it is now, so a stored line keeps the
    catalog values of its first write. Line taxes are catalog rate times the
    line total, unrounded.
    """
    catalog = join_tax_profiles(produto, produtoimp).withColumnRenamed("codproduto", "cprod")
    joined = items.join(checked_broadcast(catalog), ["tenant", "cprod"], "inner")
    df = joined.select(
        "seq", "tenant", "idempresa", "pos", "documento", "caixa", "numccf", "item",
        "data", "hora",
        F.col("cprod").alias("codproduto"), "descricao", "unidade",
        F.col("qcom").alias("qtd"), F.col("vuncom").alias("venda"),
        F.col("vprod").alias("subtotal"), "compra", F.col("codgrupo").alias("idgrupo"),
        F.col("cfopvenda").alias("cfop"), F.col("csticms").alias("sticms"),
        F.col("cstpiscofins").alias("stpiscofins"), "ncm", "cest",
        F.col("aliquotaicms").alias("aliicms"), F.col("aliquotapis").alias("alipis"),
        F.col("aliquotacofins").alias("alicofins"),
        line_tax(F.col("aliquotaicms"), F.col("vprod")).alias("vlricms"),
        line_tax(F.col("aliquotapis"), F.col("vprod")).alias("vlrpis"),
        line_tax(F.col("aliquotacofins"), F.col("vprod")).alias("vlrcofins"),
        F.lit(False).alias("cancelado"))
    return conform(df, schemas.LINE_EVENT)


# ----------------------------------------------------------------- payments

def explode_payments(gated: DataFrame) -> DataFrame:
    """One row per ``detPag`` of each accepted sale, numbered from 1.

    Every ``pag`` in document order and every ``detPag`` inside it, so
    repeated ``pag`` and repeated ``detPag`` both count.
    """
    inf = F.col("inf")
    tenders = F.flatten(F.transform(inf["pag"], lambda p: p["detPag"]))
    exploded = (accepted(gated).where(_is_sale())
                .select("seq", "tenant", "idempresa", *sale_key_columns(),
                        local_date(inf["ide"]["dhEmi"]).alias("data"),
                        local_time(inf["ide"]["dhEmi"]).alias("hora"),
                        F.posexplode(tenders).alias("pos", "t")))
    return exploded.select(
        "seq", "tenant", "idempresa", "documento", "caixa", "numccf", "data", "hora",
        (F.col("pos") + 1).cast("int").alias("ntef"),
        F.col("t")["tPag"].alias("tpag"),
        to_decimal(F.col("t")["vPag"], 15, 2).alias("vpag"))


def classify_tenders(tenders: DataFrame) -> DataFrame:
    """Cash (``tPag`` exactly ``'01'``) or card terminal (anything else, null included)."""
    return tenders.withColumn("idfinalizadora", fiscal.finaliser_id("tpag")) \
                  .withColumn("descricaofin", fiscal.finaliser_name("tpag"))


def sale_payments(gated: DataFrame) -> DataFrame:
    """One payment event per tender, in the ledger's 14-column form."""
    tenders = classify_tenders(explode_payments(gated))
    df = tenders.select(
        "seq", "tenant", "idempresa", "documento", "caixa", "numccf", "ntef",
        "idfinalizadora", "descricaofin", "data", "hora",
        F.col("vpag").alias("valor"),
        _zero2().alias("troco"), F.lit(0).alias("tef"),
        F.lit("NA").alias("nsu"), F.lit("NA").alias("rede"), F.lit("").alias("msg"),
        F.lit(1).alias("nrparcelas"), F.lit(0).alias("origem"))
    return conform(df, schemas.PAYMENT_EVENT)


# ------------------------------------------------------------------ archive

def authorization_columns() -> list[Column]:
    """Protocol status and reason, each with its own contingency default."""
    prot = F.col("prot")
    return [F.coalesce(F.nullif(prot["cStat"], F.lit("")), F.lit(fiscal.CONTINGENCY_STATUS))
            .alias("status"),
            F.coalesce(F.nullif(prot["xMotivo"], F.lit("")), F.lit(fiscal.CONTINGENCY_REASON))
            .alias("motivo")]


def sale_archive(gated: DataFrame) -> DataFrame:
    """One archive event per accepted sale: access key, status and the raw payload."""
    inf = F.col("inf")
    df = (accepted(gated).where(_is_sale())
          .select("seq", "tenant", "idempresa", *sale_key_columns(),
                  wall_clock(inf["ide"]["dhEmi"]).alias("datanf"),
                  fiscal.access_key_from_id(inf["_Id"]).alias("chave"),
                  *authorization_columns(),
                  F.col("nfce").alias("nfxml")))
    return conform(df, schemas.ARCHIVE_EVENT)


def void_archive(gated: DataFrame) -> DataFrame:
    """One archive event per accepted void, with the fixed voided status."""
    inut = F.col("inut")
    df = (accepted(gated).where(F.col("kind") == "void")
          .select("seq", "tenant", "idempresa", *sale_key_columns(),
                  wall_clock(inut["dhRecbto"]).alias("datanf"),
                  fiscal.access_key_from_id(inut["_Id"], trim=True).alias("chave"),
                  F.lit(fiscal.VOID_STATUS).alias("status"),
                  F.lit(fiscal.VOID_REASON).alias("motivo"),
                  F.col("nfce").alias("nfxml")))
    return conform(df, schemas.ARCHIVE_EVENT)


def archive_events(gated: DataFrame) -> DataFrame:
    return sale_archive(gated).unionByName(void_archive(gated))


# ------------------------------------------------ per-document field readers

def document_numbers(docs: DataFrame) -> DataFrame:
    """``numccf``, ``documento``, ``caixa`` of sales and voids with integer number and series."""
    is_doc = F.col("kind").isin(*SALE_KINDS, "void")
    keyed = docs.where(is_doc).select("seq", *sale_key_columns())
    return (keyed.where(F.col("documento").isNotNull() & F.col("caixa").isNotNull())
            .select("seq", "numccf", "documento", "caixa"))


def local_date_time(docs: DataFrame) -> DataFrame:
    """Local date and time of day of a sale's ``dhEmi``; the offset is never applied."""
    dh = F.col("inf")["ide"]["dhEmi"]
    return (docs.where(_is_sale())
            .select("seq", local_date(dh).alias("data"), local_time(dh).alias("hora"))
            .where(F.col("data").isNotNull()))


def header_cfop(docs: DataFrame) -> DataFrame:
    """The first item's ``CFOP`` of sales with at least one item."""
    det = F.col("inf")["det"]
    return (docs.where(_is_sale() & (F.coalesce(F.size(det), F.lit(0)) > 0))
            .select("seq", F.get(det, 0)["prod"]["CFOP"].alias("cfop")))


def federal_tax(docs: DataFrame) -> DataFrame:
    """``vPIS + vCOFINS`` of sales with totals; null when either is absent or unreadable."""
    tot = F.col("inf")["total"]["ICMSTot"]
    federal = to_decimal(tot["vPIS"], 15, 2) + to_decimal(tot["vCOFINS"], 15, 2)
    return (docs.where(_is_sale() & tot.isNotNull())
            .select("seq", federal.try_cast("decimal(15,2)").alias("federal")))


def access_keys(docs: DataFrame) -> DataFrame:
    """Access key (Id without its 3-letter prefix) of sales and voids that carry an Id."""
    sale_id = F.col("inf")["_Id"]
    void_id = F.col("inut")["_Id"]
    sales = (docs.where(_is_sale() & sale_id.isNotNull())
             .select("seq", F.lit("sale").alias("kind"),
                     fiscal.access_key_from_id(sale_id).alias("chave")))
    voids = (docs.where((F.col("kind") == "void") & void_id.isNotNull())
             .select("seq", F.lit("void").alias("kind"),
                     fiscal.access_key_from_id(void_id, trim=True).alias("chave")))
    return sales.unionByName(voids)


def authorization_status(docs: DataFrame) -> DataFrame:
    """Status and reason of every sale, defaulted when issued in contingency."""
    return docs.where(_is_sale()).select("seq", *authorization_columns())


def access_key_validation(docs: DataFrame) -> DataFrame:
    """Form, mod-11 check digit and field agreement of each sale's access key."""
    inf = F.col("inf")
    keyed = (docs.where(_is_sale() & inf["_Id"].isNotNull())
             .select("seq", fiscal.access_key_from_id(inf["_Id"]).alias("chave"),
                     inf["ide"]["serie"].alias("serie"), inf["ide"]["nNF"].alias("nnf")))
    checks = fiscal.access_key_checks("chave", "serie", "nnf")
    return keyed.select("seq", "chave", *[v.alias(k) for k, v in checks.items()])
