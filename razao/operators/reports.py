"""Reports over the final ledger.

Every report is a grouped aggregate (map-side combined) or a join on the sale
key. Where a report needs an order within a group, the group is either
bounded by the catalog (products of a company-month) or the work is arranged
so that no single busy company or series lands in one task: gaps in receipt
numbering are found from island boundaries with anti joins, and product pairs
are counted only among candidate products proven sufficient for an exact
top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from razao.functions.frames import conform
from razao.functions.values import month_start
from razao.schemas import SALE_KEY
from razao.sources.ledger_store import Ledger

SERIES = ["tenant", "idempresa", "caixa"]


def live_headers(headers: DataFrame) -> DataFrame:
    return headers.where(~F.col("cancelado"))


def live_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines whose sale header is not cancelled (cancellation lives on the header)."""
    return lines.join(live_headers(headers).select(*SALE_KEY), SALE_KEY, "left_semi")


def _sum0(c: str, t: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(t)


# ----------------------------------------------------------- sales summaries

def sale_overview(ledger: Ledger) -> DataFrame:
    """Each sale with the number and sum of its lines and payments, and its document's status."""
    def totals(rows: DataFrame, amount: str, number: str, total: str) -> DataFrame:
        return rows.groupBy(*SALE_KEY).agg(F.count(F.lit(1)).alias(number), _sum0(amount, "decimal(25,2)").alias(total))

    return (ledger.headers.select(*SALE_KEY, "data", "valor", "cancelado")
            .join(totals(ledger.lines, "subtotal", "lines", "lines_subtotal"), SALE_KEY, "left")
            .join(totals(ledger.payments, "valor", "payments", "paid"), SALE_KEY, "left")
            .join(ledger.archive.select(*SALE_KEY, "status"), SALE_KEY, "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast(t) for c, t in (
                ("lines", "bigint"), ("lines_subtotal", "decimal(25,2)"), ("payments", "bigint"),
                ("paid", "decimal(25,2)"))}))


def daily_sales_by_company(headers: DataFrame) -> DataFrame:
    """Live sales per company and local business day: count, gross, discounts, taxes."""
    out = (live_headers(headers)
           .groupBy("tenant", "idempresa", F.to_date("data").alias("day"))
           .agg(F.count(F.lit(1)).alias("sales"),
                _sum0("valor", "decimal(25,2)").alias("valor"),
                _sum0("desconto", "decimal(25,2)").alias("desconto"),
                _sum0("estadual", "decimal(25,2)").alias("estadual"),
                _sum0("federal", "decimal(25,2)").alias("federal")))
    return out


def tender_mix_daily(payments: DataFrame, headers: DataFrame) -> DataFrame:
    """Cash and card-terminal takings per company, local day and finaliser."""
    live = payments.join(live_headers(headers).select(*SALE_KEY), SALE_KEY, "left_semi")
    return (live.groupBy("tenant", "idempresa", F.col("data").alias("day"), "descricaofin")
            .agg(F.count(F.lit(1)).alias("tenders"),
                 _sum0("valor", "decimal(25,2)").alias("valor")))


def hourly_sales_profile(headers: DataFrame) -> DataFrame:
    """Live sales per company and local hour of day over the whole period."""
    return (live_headers(headers)
            .groupBy("tenant", "idempresa", F.hour("data").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 _sum0("valor", "decimal(25,2)").alias("valor")))


def authorization_status_counts(archive: DataFrame) -> DataFrame:
    """Stored receipts per company by final authorisation status."""
    return (archive.groupBy("tenant", "idempresa", "status")
            .agg(F.count(F.lit(1)).alias("receipts")))


def contingency_backlog(archive: DataFrame) -> DataFrame:
    """Receipts still stored with the contingency status, per company."""
    return (archive.where(F.col("status") == "9")
            .groupBy("tenant", "idempresa")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.min("datanf").alias("oldest"), F.max("datanf").alias("newest")))


def cancelled_sales_report(headers: DataFrame, archive: DataFrame) -> DataFrame:
    """Cancelled sale keys with amount, origin flag and the cancelling void's time."""
    arch = archive.select(*SALE_KEY, F.col("datanf").alias("voided_at"))
    return (headers.where(F.col("cancelado"))
            .join(arch, SALE_KEY, "left")
            .select(*SALE_KEY, "data", "valor", "canrejeicao", "voided_at"))


def terminal_series_activity(headers: DataFrame) -> DataFrame:
    """Per receipt series: live and cancelled counts, number range, first and last activity."""
    n = F.col("numccf").try_cast("bigint")
    return (headers.groupBy(*SERIES)
            .agg(F.count_if(~F.col("cancelado")).alias("live"),
                 F.count_if(F.col("cancelado")).alias("cancelled"),
                 F.min(n).alias("first_number"), F.max(n).alias("last_number"),
                 F.min("data").alias("first_at"), F.max("data").alias("last_at")))


def basket_size_distribution(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Live sales per company by their number of stored lines (0 when none)."""
    per_sale = lines.groupBy(*SALE_KEY).agg(F.count(F.lit(1)).alias("n"))
    sized = (live_headers(headers).select(*SALE_KEY)
             .join(per_sale, SALE_KEY, "left")
             .select("tenant", "idempresa", F.coalesce("n", F.lit(0)).cast("bigint").alias("lines")))
    return sized.groupBy("tenant", "idempresa", "lines").agg(F.count(F.lit(1)).alias("sales"))


# ------------------------------------------------------------ line reports

def gross_margin_by_group(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Revenue, cost and margin of live lines per tenant and product group."""
    live = live_lines(lines, headers)
    costed = F.col("compra").isNotNull()
    out = live.groupBy("tenant", "idgrupo").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("subtotal", "decimal(25,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(costed, F.col("subtotal"))), F.lit(0))
        .cast("decimal(25,2)").alias("costed_revenue"),
        F.coalesce(F.sum(F.col("compra") * F.col("qtd")), F.lit(0))
        .cast("decimal(38,6)").alias("cost"))
    return out.withColumn("margin", (F.col("costed_revenue") - F.col("cost")).cast("decimal(38,6)"))


def tax_by_ncm_monthly(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Taxable base and computed line taxes per tenant, NCM code and month."""
    live = live_lines(lines, headers)
    return (live.groupBy("tenant", "ncm", month_start("data").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 _sum0("subtotal", "decimal(25,2)").alias("base"),
                 F.sum("vlricms").cast("decimal(38,8)").alias("icms"),
                 F.sum("vlrpis").cast("decimal(38,8)").alias("pis"),
                 F.sum("vlrcofins").cast("decimal(38,8)").alias("cofins")))


def sales_by_cfop(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Live line sales per company, month and catalog operation code."""
    live = live_lines(lines, headers)
    return (live.groupBy("tenant", "idempresa", month_start("data").alias("month"), "cfop")
            .agg(F.count(F.lit(1)).alias("lines"),
                 _sum0("subtotal", "decimal(25,2)").alias("subtotal")))


def unit_price_history(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Selling unit price range per company, product and day, flagging price changes."""
    live = live_lines(lines, headers)
    return (live.groupBy("tenant", "idempresa", "codproduto", F.col("data").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("venda").alias("min_price"), F.max("venda").alias("max_price"))
            .withColumn("changed", F.col("min_price") != F.col("max_price")))


def top_products_by_company(lines: DataFrame, headers: DataFrame, k: int = 10) -> DataFrame:
    """Each company's ``k`` best-selling products by revenue per month.

    Ties are broken by product code. The window ranks products within one
    company-month, a group bounded by the catalog, and Spark pushes the rank
    limit into the window so only ``k`` rows per group survive the sort.
    """
    live = live_lines(lines, headers)
    sums = (live.groupBy("tenant", "idempresa", month_start("data").alias("month"), "codproduto")
            .agg(F.sum("subtotal").cast("decimal(25,2)").alias("revenue"),
                 F.sum("qtd").cast("decimal(25,4)").alias("quantity")))
    w = Window.partitionBy("tenant", "idempresa", "month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("codproduto").asc())
    return (sums.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("tenant", "idempresa", "month", F.col("rank").cast("int"), "codproduto",
                    "revenue", "quantity"))


def tax_reconciliation(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Document tax totals against catalog-computed line taxes, per live sale with lines."""
    both = F.col("vlrpis").isNotNull() & F.col("vlrcofins").isNotNull()
    per_sale = lines.groupBy(*SALE_KEY).agg(
        F.sum("vlricms").alias("line_icms"),
        F.sum(F.when(both, F.col("vlrpis") + F.col("vlrcofins"))).alias("line_federal"))
    out = (live_headers(headers).select(*SALE_KEY, "estadual", "federal")
           .join(per_sale, SALE_KEY, "inner"))
    return out.select(
        *SALE_KEY, "estadual", F.col("line_icms").cast("decimal(38,8)"),
        (F.col("estadual") - F.col("line_icms")).cast("decimal(38,8)").alias("icms_diff"),
        "federal", F.col("line_federal").cast("decimal(38,8)"),
        (F.col("federal") - F.col("line_federal")).cast("decimal(38,8)").alias("federal_diff"))


def payment_total_mismatch(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Live sales whose stored payments do not add up to the sale total."""
    paid = payments.groupBy(*SALE_KEY).agg(F.sum("valor").alias("paid"))
    out = (live_headers(headers).select(*SALE_KEY, "valor")
           .join(paid, SALE_KEY, "left")
           .withColumn("paid", F.coalesce("paid", F.lit(0)).cast("decimal(25,2)")))
    return (out.where(F.col("valor").isNull() | (F.col("valor") != F.col("paid")))
            .withColumn("difference", (F.col("paid") - F.col("valor")).cast("decimal(26,2)")))


def header_line_gap(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Live sales whose stored lines don't account for the header's product total."""
    per_sale = lines.groupBy(*SALE_KEY).agg(F.count(F.lit(1)).alias("lines"),
                                            F.sum("subtotal").alias("lines_subtotal"))
    out = (live_headers(headers).select(*SALE_KEY, "subtotal")
           .join(per_sale, SALE_KEY, "left")
           .withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint"))
           .withColumn("lines_subtotal",
                       F.coalesce("lines_subtotal", F.lit(0)).cast("decimal(25,2)")))
    return (out.where(F.col("subtotal").isNull()
                      | (F.col("subtotal") != F.col("lines_subtotal")))
            .withColumn("gap", (F.col("subtotal") - F.col("lines_subtotal")).cast("decimal(26,2)")))


def missing_tax_profiles(lines: DataFrame, produto: DataFrame, produtoimp: DataFrame) -> DataFrame:
    """Ledger lines whose product (matched by code in its tenant) has no tax profile."""
    products = produto.select("tenant", "codproduto", "id")
    profiled = produtoimp.select("tenant", F.col("idproduto").alias("id")).distinct()
    unprofiled = products.join(profiled, ["tenant", "id"], "left_anti").select(
        "tenant", "codproduto").distinct()
    return (lines.join(unprofiled, ["tenant", "codproduto"], "left_semi")
            .groupBy("tenant", "codproduto")
            .agg(F.count(F.lit(1)).alias("lines"),
                 _sum0("subtotal", "decimal(25,2)").alias("subtotal")))


# ---------------------------------------------------------- numbering gaps

def number_gaps(headers: DataFrame) -> DataFrame:
    """Maximal runs of receipt numbers missing inside each series' observed range.

    Works from island boundaries rather than a window over all numbers of a
    series: a number ends an island when its successor is absent and starts
    one when its predecessor is absent (two anti joins on the high-cardinality
    ``(series, number)``). Only boundaries -- two rows per gap -- are then
    ordered within a series, so a very busy series never sends all of its
    numbers to one task.
    """
    values = (headers.select(*SERIES, F.col("numccf").try_cast("bigint").alias("n"))
              .where(F.col("n").isNotNull()).distinct())
    succ = values.select(*SERIES, (F.col("n") - 1).alias("n"))
    pred = values.select(*SERIES, (F.col("n") + 1).alias("n"))
    ends = values.join(succ, SERIES + ["n"], "left_anti").withColumn("kind", F.lit(1))
    starts = values.join(pred, SERIES + ["n"], "left_anti").withColumn("kind", F.lit(0))
    bounds = ends.unionByName(starts)
    w = Window.partitionBy(*SERIES).orderBy("n", "kind")
    nxt = bounds.withColumn("next_n", F.lead("n").over(w)) \
                .withColumn("next_kind", F.lead("kind").over(w))
    gaps = nxt.where((F.col("kind") == 1) & (F.col("next_kind") == 0))
    return gaps.select(*SERIES, (F.col("n") + 1).alias("gap_start"),
                       (F.col("next_n") - 1).alias("gap_end"),
                       (F.col("next_n") - F.col("n") - 1).alias("missing"))


# ----------------------------------------------------------- ledger audit

def ledger_integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of a stored ledger's referential rules, one row per rule (all five).

    Takes the tables as stored, which are tied together by the sale id, so that
    rows whose header is missing are seen.
    """
    sale = ["tenant", "idvenda"]
    headers = tables["venda"].withColumnRenamed("id", "idvenda")

    def count_rows(df: DataFrame, rule: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(rule).alias("rule"), "violations")

    def without(df: DataFrame, other: DataFrame) -> DataFrame:
        return df.select(*sale).join(other.select(*sale), sale, "left_anti")

    rules = [
        count_rows(without(tables["vendamov"], headers), "line_without_header"),
        count_rows(without(tables["vendarec"], headers), "payment_without_header"),
        count_rows(without(tables["vendaxml"], headers), "archive_without_header"),
        count_rows(without(headers, tables["vendaxml"]), "header_without_archive"),
        count_rows(headers.where("cancelado").select(*sale)
                   .join(tables["vendarec"].select(*sale), sale, "left_semi"),
                   "cancelled_with_payments"),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


# ------------------------------------------------------ approximate reports

def distinct_products_approx(lines: DataFrame, headers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct products sold per company and month.

    A DataSketches HLL sketch per group (``lg_k`` 14: about 0.8% standard
    error, and exact while a group holds few products). Sketches merge
    map-side, so the shuffle carries one small sketch per group and task.
    """
    live = live_lines(lines, headers)
    return (live.groupBy("tenant", "idempresa", month_start("data").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("codproduto", lg_k))
                 .cast("double").alias("products")))


def heavy_hitter_products(lines: DataFrame, headers: DataFrame, total: int,
                          share: float = 0.00075) -> DataFrame:
    """Products ``(tenant, codproduto)`` holding more than ``share`` of ``total`` live lines.

    The per-product count is a map-side-combined aggregate (one row per
    product per task), so it is exact at no extra cost; the threshold sits
    between the must-report and must-not-report shares.
    """
    live = live_lines(lines, headers)
    counts = live.groupBy("tenant", "codproduto").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") > F.lit(share * total))


def sale_products(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct ``(sale key, codproduto)`` of live sales."""
    return live_lines(lines, headers).select(*SALE_KEY, "codproduto").distinct()


def product_pair_counts(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Sales containing both products, for pairs of candidate products per tenant."""
    cand = items.join(candidates.select("tenant", "codproduto"), ["tenant", "codproduto"],
                      "left_semi")
    a = cand.select(*SALE_KEY, F.col("codproduto").alias("code_a"))
    b = cand.select(*SALE_KEY, F.col("codproduto").alias("code_b"))
    pairs = a.join(b, SALE_KEY, "inner").where(F.col("code_a") < F.col("code_b"))
    return pairs.groupBy("tenant", "code_a", "code_b").agg(F.count(F.lit(1)).alias("sales"))


def rank_pairs(pair_counts: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("tenant").orderBy(F.col("sales").desc(), "code_a", "code_b")
    return (pair_counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("tenant", F.col("rank").cast("int"), "code_a", "code_b", "sales"))


def company_statement(ledger: Ledger) -> DataFrame:
    """Per company and month: sales, cancellations, cost, taxes and takings of live sales.

    Lines and payments are summed per sale first, so that a sale with several
    of either counts once in the header's amounts. A month is that of the header.
    """
    lines = ledger.lines.groupBy(*SALE_KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("compra") * F.col("qtd")).alias("cost"),
        F.sum("vlricms").alias("icms"))
    paid = ledger.payments.groupBy(*SALE_KEY).agg(
        *(F.sum(F.when(F.col("idfinalizadora") == number, F.col("valor"))).alias(name)
          for number, name in ((1, "cash"), (2, "card"))))
    contingency = ledger.archive.where(F.col("status") == "9").select(
        *SALE_KEY, F.lit(1).alias("contingency"))
    sales = ledger.headers.select(*SALE_KEY, "cancelado", "valor", "desconto",
                                  F.trunc(F.to_date("data"), "month").alias("month"))
    for part in (lines, paid, contingency):
        sales = sales.join(part, SALE_KEY, "left")
    live = ~F.col("cancelado")

    def total(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(live, F.col(column))), F.lit(0)).cast(kind).alias(column)

    return sales.groupBy("tenant", "idempresa", "month").agg(
        F.count_if(live).alias("sales"), F.count_if("cancelado").alias("cancelled"),
        total("valor", "decimal(25,2)"), total("desconto", "decimal(25,2)"), total("lines", "bigint"),
        total("cost", "decimal(38,6)"), total("icms", "decimal(38,8)"), total("cash", "decimal(25,2)"),
        total("card", "decimal(25,2)"), total("contingency", "bigint"))


def unapplied_cancellations(headers: DataFrame, archive: DataFrame, events: DataFrame) -> DataFrame:
    """Live sales whose archived access key a cancellation event of the same company names."""
    cancelled = events.groupBy("tenant", "idempresa", "chave").agg(
        F.count_distinct(F.struct("feed", "envelope_id")).alias("events"),
        F.min("polled_at").alias("first_polled"))
    return (live_headers(headers).select(*SALE_KEY, "data", "valor")
            .join(archive.select(*SALE_KEY, "chave"), SALE_KEY)
            .join(cancelled, ["tenant", "idempresa", "chave"])
            .select(*SALE_KEY, "data", "valor", "chave", "events", "first_polled"))
