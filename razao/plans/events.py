"""Jobs exposing the gate and each event builder over all landed envelopes.

Every job routes, parses and gates the envelopes as the ledger job does
(:func:`razao.plans.ledger.gate`), then projects one stage. Outputs keyed by
routed envelope drop the duplicates of rows landed twice on their narrow key
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.operators import events as ev
from razao.operators import gate as gt
from razao.operators import merge as mg
from razao.plans.ledger import gate
from razao.sources.tables import Inputs, load_inputs

ROUTED = ["seq", "tenant", "idempresa"]

# Reference SQL (DuckDB) for the enrichment catalog.
TAX_PROFILE_CATALOG_SQL = """
SELECT p.tenant, p.id, p.codproduto, i.cfopvenda, i.csticms, i.cstpiscofins,
       i.aliquotaicms, i.aliquotapis, i.aliquotacofins, i.ncm, i.cest
FROM produto p
LEFT JOIN produtoimp i ON i.tenant = p.tenant AND i.idproduto = p.id
"""


def _gated(spark: SparkSession, data_dir: str, payload: bool = False) -> tuple[Inputs, DataFrame]:
    """Inputs and gated documents; the raw payload is staged only for jobs that return it."""
    inputs = load_inputs(spark, data_dir)
    return inputs, gate(inputs, payload=payload)


def gate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every routed envelope, with the first reason that applies."""
    _, gated = _gated(spark, data_dir)
    return gt.gate_documents(gated)


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined routed envelopes with their reason and payload as landed."""
    _, gated = _gated(spark, data_dir, payload=True)
    return gt.rejected_documents(gated)


def ack_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes to confirm on their feed: stored and not confirmed before."""
    inputs, gated = _gated(spark, data_dir)
    return gt.ack_outbox(gated, inputs.ack_log)


def link_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stable sale id per sale key among accepted events."""
    _, gated = _gated(spark, data_dir)
    return ev.link_sale_ids(gated)


def sale_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header event per accepted sale."""
    _, gated = _gated(spark, data_dir)
    return ev.sale_headers(gated).dropDuplicates(ROUTED)


def void_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cancelled, zero-valued header event per accepted void."""
    _, gated = _gated(spark, data_dir)
    return ev.void_headers(gated).dropDuplicates(ROUTED)


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of each accepted sale, numbered as the ledger does."""
    _, gated = _gated(spark, data_dir)
    return (ev.explode_items(gated)
            .select("seq", "tenant", "idempresa", "pos", "item", "cprod", "cfop", "qcom",
                    "vuncom", "vprod")
            .dropDuplicates(ROUTED + ["pos"]))


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted items matched to their tenant's catalog rows by code."""
    inputs, gated = _gated(spark, data_dir)
    return ev.join_products(ev.explode_items(gated), inputs.produto) \
        .dropDuplicates(ROUTED + ["pos", "id"])


def join_tax_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment catalog: products with their tax profiles."""
    inputs = load_inputs(spark, data_dir)
    return gt.join_tax_profiles(inputs.produto, inputs.produtoimp).select(
        "tenant", "id", "codproduto", "cfopvenda", "csticms", "cstpiscofins", "aliquotaicms",
        "aliquotapis", "aliquotacofins", "ncm", "cest")


def sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One enriched line event per accepted item with a known product."""
    inputs, gated = _gated(spark, data_dir)
    lines = ev.sale_lines(ev.explode_items(gated), inputs.produto, inputs.produtoimp)
    return lines.dropDuplicates(ROUTED + ["pos"])


def line_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded ICMS, PIS and COFINS of each sale line from catalog rates."""
    inputs, gated = _gated(spark, data_dir)
    lines = ev.sale_lines(ev.explode_items(gated), inputs.produto, inputs.produtoimp)
    return (lines.select("seq", "tenant", "idempresa", "pos", F.col("subtotal").alias("vprod"),
                         "vlricms", "vlrpis", "vlrcofins")
            .dropDuplicates(ROUTED + ["pos"]))


def explode_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tender of each accepted sale, numbered from 1."""
    _, gated = _gated(spark, data_dir)
    return (ev.explode_payments(gated)
            .select("seq", "tenant", "idempresa", "ntef", "tpag", "vpag")
            .dropDuplicates(ROUTED + ["ntef"]))


def classify_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tender mapped to cash or card terminal."""
    _, gated = _gated(spark, data_dir)
    return (ev.classify_tenders(ev.explode_payments(gated))
            .select("seq", "tenant", "idempresa", "ntef", "tpag", "idfinalizadora",
                    "descricaofin")
            .dropDuplicates(ROUTED + ["ntef"]))


def sale_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One payment event per tender, in the ledger's 14-column form."""
    _, gated = _gated(spark, data_dir)
    return ev.sale_payments(gated).dropDuplicates(ROUTED + ["ntef"])


def sale_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive event per accepted sale."""
    _, gated = _gated(spark, data_dir, payload=True)
    return ev.sale_archive(gated).dropDuplicates(ROUTED)


def void_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive event per accepted void."""
    _, gated = _gated(spark, data_dir, payload=True)
    return ev.void_archive(gated).dropDuplicates(ROUTED)


def void_delete_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment events that survive the voids of their sale."""
    _, gated = _gated(spark, data_dir)
    payments = ev.sale_payments(gated).dropDuplicates(ROUTED + ["ntef"])
    voids = mg.void_keys(ev.void_headers(gated))
    return (mg.void_delete_payments(payments, voids)
            .select("seq", "tenant", "idempresa", "documento", "caixa", "numccf", "ntef",
                    "valor"))
