"""All-or-nothing acceptance of routed envelopes, quarantine and acknowledgements.

A routed envelope is stored whole or not at all. Its reason is the first that
applies: ``bad_payload``, ``malformed_xml``, ``unknown_root``,
``missing_field``, ``bad_value`` (all document-level, see
:mod:`razao.operators.documents`) and ``ambiguous_product``, which depends on
the tenant's catalog: some item code matches more than one row of the product
catalog left-joined to its tax profiles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.frames import checked_broadcast
from razao.operators.documents import SALE_KINDS, read_documents
from razao.operators.routing import route_envelopes

ROUTED_KEY = ["seq", "tenant", "idempresa"]


def join_tax_profiles(produto: DataFrame, produtoimp: DataFrame) -> DataFrame:
    """The enrichment catalog: each product with each of its tax profiles.

    A product without a profile keeps one row with null tax columns; one with
    two profiles gives two rows.
    """
    imp = produtoimp.withColumnRenamed("idproduto", "id")
    return produto.join(imp, ["tenant", "id"], "left")


def ambiguous_codes(produto: DataFrame, produtoimp: DataFrame) -> DataFrame:
    """``(tenant, codproduto)`` matching more than one catalog row, with counts.

    Aggregated with map-side combining, so a code repeated in a huge catalog
    never gathers its rows in one task.
    """
    catalog = join_tax_profiles(produto, produtoimp)
    return (catalog.groupBy("tenant", "codproduto")
            .agg(F.count(F.lit(1)).alias("catalog_rows"),
                 F.count_distinct("id").alias("product_ids"))
            .where(F.col("catalog_rows") > 1))


def ambiguous_documents(routed_docs: DataFrame, produto: DataFrame,
                        produtoimp: DataFrame) -> DataFrame:
    """Routed sale envelopes (``seq, tenant, idempresa``) holding an ambiguous item code.

    Items are exploded narrowly (four columns) and semi-joined to the
    ambiguous codes, which are a small slice of master data and broadcast
    after a size check.
    """
    codes = checked_broadcast(ambiguous_codes(produto, produtoimp)
                              .select("tenant", F.col("codproduto").alias("cprod")))
    items = (routed_docs
             .where(F.col("doc_reason").isNull() & F.col("kind").isin(*SALE_KINDS))
             .select(*ROUTED_KEY, F.explode(F.col("inf")["det"]["prod"]["cProd"]).alias("cprod")))
    return (items.join(codes, ["tenant", "cprod"], "left_semi")
            .select(*ROUTED_KEY).distinct())


def routed_documents(envelopes: DataFrame, routes: DataFrame) -> DataFrame:
    """Envelopes routed to their companies, decoded, parsed and checked per document.

    The route join is a checked broadcast, so routing, decoding and parsing
    run in one narrow stage.
    """
    return read_documents(route_envelopes(envelopes, routes))


def apply_gate(routed_docs: DataFrame, produto: DataFrame, produtoimp: DataFrame,
               stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add the final ``reason`` (null means accepted) to routed documents.

    Only the envelopes found ambiguous are joined back. ``stage``
    materialises that set once when several outputs read the gated documents;
    a materialised set is then counted cheaply and broadcast when its size is
    within bounds, so the documents (with their payloads) are never shuffled
    for this join. Unstaged, adaptive execution decides at run time.
    """
    hits = ambiguous_documents(routed_docs, produto, produtoimp).withColumn("ambiguous", F.lit(True))
    if stage is not None:
        hits = checked_broadcast(stage(hits))
    return (routed_docs.join(hits, ROUTED_KEY, "left")
            .withColumn("reason", F.coalesce(
                F.col("doc_reason"),
                F.when(F.col("ambiguous"), F.lit("ambiguous_product"))))
            .drop("ambiguous"))


def gate_documents(gated: DataFrame) -> DataFrame:
    """One row per routed envelope: ``seq, tenant, idempresa, kind, reason``."""
    return (gated.select("seq", "tenant", "idempresa", "kind", "reason")
            .dropDuplicates(ROUTED_KEY))


def rejected_documents(gated: DataFrame, cluster: bool = False) -> DataFrame:
    """Quarantine: routed envelopes with a reason, and their payload as landed.

    ``cluster`` gives each task a contiguous run of tenants, for a quarantine
    about to be written by tenant: about one file per task, not one per task and tenant.
    """
    rejected = (gated.where(F.col("reason").isNotNull())
                .select("seq", "tenant", "idempresa", "feed", "envelope_id", "reason", "nfce"))
    if cluster:
        rejected = rejected.repartitionByRange("tenant", "idempresa", "seq")
    return rejected.dropDuplicates(ROUTED_KEY)


def ack_outbox(gated: DataFrame, ack_log: DataFrame) -> DataFrame:
    """``(feed, envelope_id)`` to confirm: every routed delivery stored, none confirmed before.

    An envelope id is confirmed only when all copies of all its routed
    deliveries were accepted; ids already in the acknowledgement log are left
    out, so a rerun lists nothing twice.
    """
    verdict = (gated.groupBy("feed", "envelope_id")
               .agg(F.bool_and(F.col("reason").isNull()).alias("stored"))
               .where(F.col("stored")))
    acked = ack_log.select("feed", "envelope_id")
    return verdict.select("feed", "envelope_id").join(acked, ["feed", "envelope_id"], "left_anti")
