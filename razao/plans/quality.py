"""Data-quality jobs over the gated envelopes: rejects, catalog gaps, timing, resends.

They read the same routed and gated documents as the ledger job and
aggregate with map-side combining; distinct counts are rewritten by Spark
into two aggregation steps, so one busy company is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.functions.values import instant, seconds_between, to_decimal, to_int, wall_clock
from razao.operators import events as ev
from razao.operators import gate as gt
from razao.operators.documents import SALE_KINDS
from razao.operators.routing import eligible_companies
from razao.plans.ledger import gate
from razao.schemas import SALE_KEY
from razao.sources.tables import load_inputs

ROUTED = ["seq", "tenant", "idempresa"]


def _gated(spark: SparkSession, data_dir: str, fingerprint: bool = False):
    inputs = load_inputs(spark, data_dir)
    return inputs, gate(inputs, payload=False, fingerprint=fingerprint)


def _accepted_sales(gated: DataFrame) -> DataFrame:
    return gated.where(F.col("reason").isNull() & F.col("kind").isin(*SALE_KINDS))


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected routed envelopes per company and reason over a whole run."""
    _, gated = _gated(spark, data_dir)
    rejected = gated.where(F.col("reason").isNotNull())
    return (rejected.groupBy("tenant", "idempresa", "reason")
            .agg(F.count_distinct("seq").alias("rejects"),
                 F.count_distinct("feed", "envelope_id").alias("envelopes"),
                 F.min("polled_at").alias("first_polled"),
                 F.max("polled_at").alias("last_polled")))


def ambiguous_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog codes matching several rows, and how many routed receipts they blocked."""
    inputs, gated = _gated(spark, data_dir)
    codes = gt.ambiguous_codes(inputs.produto, inputs.produtoimp)
    blocked_items = (gated.where(F.col("reason") == "ambiguous_product")
                     .select(*ROUTED, F.explode(F.col("inf")["det"]["prod"]["cProd"])
                             .alias("codproduto"))
                     .distinct())
    blocked = (blocked_items.join(codes.select("tenant", "codproduto"),
                                  ["tenant", "codproduto"], "left_semi")
               .groupBy("tenant", "codproduto")
               .agg(F.count(F.lit(1)).alias("rejected")))
    return (codes.join(blocked, ["tenant", "codproduto"], "left")
            .select("tenant", "codproduto", "catalog_rows", "product_ids",
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))


def unknown_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes on accepted receipts missing from the tenant's catalog, with sales."""
    inputs, gated = _gated(spark, data_dir)
    items = ev.explode_items(gated).dropDuplicates(ROUTED + ["pos"])
    known = inputs.produto.select("tenant", F.col("codproduto").alias("cprod")).distinct()
    unknown = items.join(known, ["tenant", "cprod"], "left_anti")
    return (unknown.groupBy("tenant", "cprod")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_distinct(*SALE_KEY[1:]).alias("sales"),
                 F.sum("vprod").cast("decimal(25,2)").alias("value")))


def issuer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales whose issuer tax id is not their company's."""
    inputs, gated = _gated(spark, data_dir)
    company = (inputs.empresa.select("tenant", F.col("id").alias("idempresa"),
                                     F.col("cnpj").alias("company_cnpj"))
               .dropDuplicates(["tenant", "idempresa"]))
    sales = (_accepted_sales(gated)
             .select(*ROUTED, F.col("inf")["emit"]["CNPJ"].alias("issuer_cnpj"))
             .dropDuplicates(ROUTED))
    joined = sales.join(company, ["tenant", "idempresa"], "left")
    return (joined.where(F.col("issuer_cnpj").isNull()
                         | ~F.col("issuer_cnpj").eqNullSafe(F.col("company_cnpj")))
            .select("seq", "tenant", "idempresa", "company_cnpj", "issuer_cnpj"))


def _delays(gated: DataFrame) -> DataFrame:
    dh = F.col("inf")["ide"]["dhEmi"]
    return (_accepted_sales(gated)
            .select(*ROUTED, *ev.sale_key_columns(), instant(dh).alias("issued_at"),
                    "polled_at")
            .dropDuplicates(ROUTED)
            .withColumn("delay_s", seconds_between("polled_at", "issued_at")))


def late_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales landed more than a day after issue."""
    _, gated = _gated(spark, data_dir)
    return (_delays(gated).where(F.col("delay_s") > 24 * 3600)
            .select("seq", "tenant", "idempresa", "documento", "caixa", "numccf",
                    "issued_at", "polled_at", (F.col("delay_s") / 3600.0).alias("delay_hours")))


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile issue-to-landing delay per company.

    ``percentile_approx`` keeps a mergeable quantile summary per company
    (rank error at most 1/10000 of the events), so a busy company's delays
    are summarised map-side instead of being gathered and sorted.
    """
    _, gated = _gated(spark, data_dir)
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], 10000)
    return (_delays(gated).groupBy("tenant", "idempresa")
            .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
            .select("tenant", "idempresa", "events", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales received more than once, and whether items, payments or status changed.

    Each event's item and payment lists are reduced, inside the row, to a
    fingerprint of their sorted contents; a sale key then only compares its
    smallest and largest one, so no list is ever gathered across events.
    """
    _, gated = _gated(spark, data_dir, fingerprint=True)
    inf = F.col("inf")
    det = inf["det"]
    single = F.size(det) == 1
    items = F.array_sort(F.transform(det, lambda d: F.struct(
        F.when(single, F.lit(1)).otherwise(to_int(d["_nItem"])).alias("item"),
        d["prod"]["cProd"].alias("cprod"),
        to_decimal(d["prod"]["qCom"], 15, 4).alias("qcom"),
        to_decimal(d["prod"]["vUnCom"], 21, 10).alias("vuncom"),
        to_decimal(d["prod"]["vProd"], 15, 2).alias("vprod"))))
    tenders = F.flatten(F.transform(inf["pag"], lambda p: p["detPag"]))
    pays = F.transform(tenders, lambda t, i: F.struct(
        (i + 1).alias("ntef"), t["tPag"].alias("tpag"),
        to_decimal(t["vPag"], 15, 2).alias("vpag")))
    status = F.coalesce(F.nullif(F.col("prot")["cStat"], F.lit("")), F.lit("9"))
    events = (_accepted_sales(gated)
              .select(*ROUTED, *ev.sale_key_columns(), "nfce",
                      F.sha2(F.to_json(items), 256).alias("items_fp"),
                      F.sha2(F.to_json(pays), 256).alias("pays_fp"),
                      status.alias("status"))
              .dropDuplicates(ROUTED))
    return (events.groupBy(*SALE_KEY)
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("nfce").alias("payloads"),
                 *[(F.min(c) != F.max(c)).alias(name) for c, name in (
                     ("items_fp", "items_changed"), ("pays_fp", "payments_changed"), ("status", "status_changed"))])
            .where(F.col("events") >= 2))


def void_without_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers voided with no accepted sale: the true unused-number voids."""
    _, gated = _gated(spark, data_dir)
    accepted = (gated.where(F.col("reason").isNull())
                .select(*ROUTED, "kind", *ev.sale_key_columns(),
                        wall_clock(F.col("inut")["dhRecbto"]).alias("void_at"))
                .dropDuplicates(ROUTED))
    is_void = F.col("kind") == "void"
    return (accepted.groupBy(*SALE_KEY)
            .agg(F.count_if(is_void).alias("voids"),
                 F.count_if(~is_void).alias("sales"),
                 F.min(F.when(is_void, F.col("void_at"))).alias("first_void_at"))
            .where((F.col("voids") > 0) & (F.col("sales") == 0))
            .select(*SALE_KEY, "voids", "first_void_at"))


def company_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each eligible company's receipts still arrive, are accepted and get confirmed.

    Companies that the feed service does not know have no ``remote_id``, and
    those without envelopes count 0 everywhere. ``silent_hours`` runs from a
    company's last envelope to the last one of all.
    """
    inputs, gated = _gated(spark, data_dir)
    company, delivery = ["tenant", "idempresa"], ["feed", "envelope_id"]
    counts = gated.select(*ROUTED, "polled_at", "reason").dropDuplicates(ROUTED).groupBy(*company).agg(
        F.count(F.lit(1)).alias("envelopes"), F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"), F.max("polled_at").alias("last_polled"))
    waiting = (gated.select(*company, *delivery).distinct().join(inputs.ack_log, delivery, "left_anti")
               .groupBy(*company).agg(F.count(F.lit(1)).alias("unacknowledged")))
    latest = inputs.envelopes.agg(F.max("polled_at").alias("latest"))
    numbers = ["envelopes", "accepted", "rejected", "unacknowledged"]
    # The latest time is a single row, which every company is compared with.
    return (eligible_companies(inputs.tenants, inputs.empresa, inputs.configcaixa)
            .join(inputs.company_directory, "cnpj", "left").join(counts, company, "left")
            .join(waiting, company, "left").join(F.broadcast(latest), F.lit(True), "left").fillna(0, numbers)
            .select(*company, "cnpj", "remote_id", *numbers, "last_polled",
                    (seconds_between("latest", "last_polled") / 3600.0).alias("silent_hours")))
