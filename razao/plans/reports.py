"""Jobs that fold the ledger and report on it.

Each report job takes a data folder or a stored ledger. From a data folder it
computes the final ledger of all landed envelopes from empty state
(:func:`razao.plans.ledger.ledger_of`); a stored ledger is read as it is. Jobs that must
check written tables (``receipts_to_ledger``, ``write_ledger``,
``ledger_integrity_audit``) run the full synchronisation into a fresh folder
under the session's checkpoint root and read the written ledger back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from razao.operators import analytics as an
from razao.operators import reports as rp
from razao.operators.documents import cancellation_events
from razao.operators.routing import route_envelopes
from razao.plans.ledger import ledger_of, routes_of, run_sync, staged
from razao.session import work_dir
from razao.sources.ledger_store import (
    LEDGER_TABLES,
    path_exists,
    read_ledger,
    read_ledger_tables,
    write_ledger,
)
from razao.sources.tables import load_inputs


def _ledger(spark: SparkSession, data_dir: str, payload: bool = False):
    """The ledger stored in ``data_dir``, or else the one folded from its envelopes.

    Reports read no raw documents, so by default none are staged.
    """
    if path_exists(spark, os.path.join(data_dir, "venda")):
        return read_ledger(spark, data_dir)
    return ledger_of(load_inputs(spark, data_dir), payload=payload)


# ---------------------------------------------------------------- the ledger

def merge_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final sale-header ledger: first event's columns, last event's cancelled flag."""
    return _ledger(spark, data_dir).headers


def merge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final sale-line ledger: the first line written per item number."""
    return _ledger(spark, data_dir).lines


def merge_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final payment ledger after voids and resends."""
    return _ledger(spark, data_dir).payments


def merge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final document archive: the latest document per sale key."""
    return _ledger(spark, data_dir, payload=True).archive


def receipts_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch synchronisation of every tenant; returns the written header ledger, read back.

    Writes the four ledger tables, the quarantine and the acknowledgement
    outbox under a new folder of the checkpoint root.
    """
    result = run_sync(spark, load_inputs(spark, data_dir), work_dir(spark, "receipts_to_ledger"))
    return result.ledger.headers


def write_ledger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four ledger tables per tenant and count the rows read back."""
    path = work_dir(spark, "write_ledger")
    write_ledger(ledger_of(load_inputs(spark, data_dir), cluster=True), path)
    tables = read_ledger_tables(spark, path)
    counts = [tables[name].groupBy("tenant").agg(F.count(F.lit(1)).alias("rows"))
              .select("tenant", F.lit(name).alias("table_name"), "rows")
              for name in LEDGER_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential rules of the written ledger, one row per rule with its violations."""
    out_dir = work_dir(spark, "ledger_integrity_audit")
    run_sync(spark, load_inputs(spark, data_dir), out_dir)
    return rp.ledger_integrity_audit(read_ledger_tables(spark, os.path.join(out_dir, "ledger")))


# ------------------------------------------------------------------- reports

def daily_sales_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sales per company and local day."""
    return rp.daily_sales_by_company(_ledger(spark, data_dir).headers)


def tender_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash and card takings per company and local day."""
    led = _ledger(spark, data_dir)
    return rp.tender_mix_daily(led.payments, led.headers)


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sales per company and local hour of day."""
    return rp.hourly_sales_profile(_ledger(spark, data_dir).headers)


def authorization_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored receipts per company and final authorisation status."""
    return rp.authorization_status_counts(_ledger(spark, data_dir).archive)


def company_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of each company: sales, costs, taxes and takings."""
    return rp.company_statement(_ledger(spark, data_dir))


def unapplied_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sales that the feed cancelled by an event the ledger does not apply."""
    inputs = load_inputs(spark, data_dir)
    led = ledger_of(inputs, payload=False)
    events = cancellation_events(route_envelopes(inputs.envelopes, routes_of(inputs)))
    return rp.unapplied_cancellations(led.headers, led.archive, events)


def contingency_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts still stored in contingency, per company."""
    return rp.contingency_backlog(_ledger(spark, data_dir).archive)


def cancelled_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled sales with amount and cancelling void time."""
    led = _ledger(spark, data_dir)
    return rp.cancelled_sales_report(led.headers, led.archive)


def terminal_series_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity summary per receipt series."""
    return rp.terminal_series_activity(_ledger(spark, data_dir).headers)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sales per company by number of stored lines."""
    led = _ledger(spark, data_dir)
    return rp.basket_size_distribution(led.headers, led.lines)


def gross_margin_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and margin per tenant and product group."""
    led = _ledger(spark, data_dir)
    return rp.gross_margin_by_group(led.lines, led.headers)


def tax_by_ncm_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxable base and line taxes per tenant, NCM code and month."""
    led = _ledger(spark, data_dir)
    return rp.tax_by_ncm_monthly(led.lines, led.headers)


def sales_by_cfop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live line sales per company, month and operation code."""
    led = _ledger(spark, data_dir)
    return rp.sales_by_cfop(led.lines, led.headers)


def unit_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price range per company, product and day."""
    led = _ledger(spark, data_dir)
    return rp.unit_price_history(led.lines, led.headers)


def top_products_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-selling products per company and month."""
    led = _ledger(spark, data_dir)
    return rp.top_products_by_company(led.lines, led.headers)


def tax_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document tax totals against catalog line taxes per live sale."""
    led = _ledger(spark, data_dir)
    return rp.tax_reconciliation(led.headers, led.lines)


def payment_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sales whose payments don't add up to the total."""
    led = _ledger(spark, data_dir)
    return rp.payment_total_mismatch(led.headers, led.payments)


def header_line_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sales whose lines don't account for the header's product total."""
    led = _ledger(spark, data_dir)
    return rp.header_line_gap(led.headers, led.lines)


def missing_tax_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold products without a tax profile."""
    inputs = load_inputs(spark, data_dir)
    led = ledger_of(inputs, payload=False)
    return rp.missing_tax_profiles(led.lines, inputs.produto, inputs.produtoimp)


def number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in each series' receipt numbering."""
    return rp.number_gaps(_ledger(spark, data_dir).headers)


def distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products sold per company and month."""
    led = _ledger(spark, data_dir)
    return rp.distinct_products_approx(led.lines, led.headers)


def heavy_hitter_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding a large share of all live lines across tenants.

    The total number of live lines is one scalar action; the threshold is
    then a literal in the filter.
    """
    led = _ledger(spark, data_dir)
    total = rp.live_lines(led.lines, led.headers).count()
    return rp.heavy_hitter_products(led.lines, led.headers, total)


def product_pair_affinity(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top product pairs bought together per tenant, exact, without counting every pair.

    A pair's count never exceeds the sale count of either product. Pairs
    are counted among each tenant's ``m`` best-selling products only; the
    result is exact for a tenant once its ``k``-th pair count exceeds the
    sale count of its best product left out. Tenants that are not yet exact
    get four times as many candidates and are counted again. Only per-tenant
    thresholds reach the driver.
    """
    led = _ledger(spark, data_dir)
    items = rp.sale_products(led.lines, led.headers)
    items = staged(items)
    popularity = items.groupBy("tenant", "codproduto").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("tenant").orderBy(F.col("n").desc(), "codproduto")
    ranked = popularity.withColumn("r", F.row_number().over(w))
    m = 64
    done = None
    pending = [row["tenant"] for row in ranked.select("tenant").distinct().collect()]
    while pending:
        todo = ranked.where(F.col("tenant").isin(pending))
        cands = todo.where(F.col("r") <= m)
        top = staged(rp.rank_pairs(rp.product_pair_counts(items, cands), k))
        kth = top.groupBy("tenant").agg(F.count(F.lit(1)).alias("pairs"),
                                        F.min("sales").alias("kth"))
        left_out = todo.where(F.col("r") == m + 1).select("tenant", F.col("n").alias("next_n"))
        verdict = (todo.select("tenant").distinct()
                   .join(kth, "tenant", "left").join(left_out, "tenant", "left")
                   .withColumn("exact", F.col("next_n").isNull()
                               | ((F.col("pairs") == k) & (F.col("kth") > F.col("next_n")))))
        flags = {r["tenant"]: r["exact"] for r in verdict.collect()}
        finished = [t for t, ok in flags.items() if ok]
        if finished:
            part = top.where(F.col("tenant").isin(finished))
            done = part if done is None else done.unionByName(part)
        pending = [t for t, ok in flags.items() if not ok]
        m *= 4
    if done is None:
        return rp.rank_pairs(rp.product_pair_counts(items, ranked.limit(0)), k)
    return done


def sales_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly scores of each receipt series' daily activity against its own history."""
    return an.sales_anomaly_scores(_ledger(spark, data_dir).headers)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next two weeks of daily unit sales per company and product."""
    led = _ledger(spark, data_dir)
    return an.demand_forecast(led.lines, led.headers)


def series_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per till and local day: live and cancelled receipts, takings, void rate, in-day gaps."""
    return an.series_daily_activity(_ledger(spark, data_dir).headers)
