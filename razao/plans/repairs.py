"""Mending a stored ledger after the product catalog was completed or corrected.

Receipts are rejected when a product code is ambiguous, lines are left out when
their product is unknown, and lines stay untaxed when it has no tax profile. Once
the catalog is right, these jobs make good what was lost. Each works on the folder
of one synchronisation run (``ledger``, ``documents``, ``rejected_documents``,
``ack_outbox``), rewrites no tenant without changes, and changes nothing when run
again. A job that was interrupted can be started again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao import schemas
from razao.functions import fiscal
from razao.functions.frames import checked_broadcast, conform
from razao.operators import events as ev
from razao.operators import gate as gt
from razao.operators import merge as mg
from razao.operators.documents import SALE_KINDS, read_documents
from razao.plans.ledger import STAGED_COLUMNS, FoldedLedger, LedgerEvents, staged
from razao.schemas import SALE_KEY
from razao.sources.ledger_store import (Ledger, ledger_rows, read_ledger, read_ledger_tables, small_payload_tasks,
                                        vendamov_rows, with_sale_key, write_ledger_tables, write_table)
from razao.sources.tables import Inputs

REJECTED = "seq bigint, idempresa bigint, feed string, envelope_id string, reason string, nfce string, tenant string"
AMBIGUOUS = "ambiguous_product"
LINE_KEY = [*SALE_KEY, "item"]
# What a line takes from its product's tax profile, by the profile's own column names.
PROFILE = {"cfop": "cfopvenda", "sticms": "csticms", "stpiscofins": "cstpiscofins", "ncm": "ncm", "cest": "cest",
           "aliicms": "aliquotaicms", "alipis": "aliquotapis", "alicofins": "aliquotacofins"}
TAXES = {"vlricms": "aliicms", "vlrpis": "alipis", "vlrcofins": "alicofins"}


@dataclass
class Repair:
    """The ledger after a repair, the rows that it brought in, and those it had to leave out."""

    ledger: Ledger
    added: DataFrame
    left_out: DataFrame


def _of_tenants(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of the tenants that occur in ``rows``."""
    return table.join(checked_broadcast(rows.select("tenant").distinct()), "tenant", "left_semi")


# ------------------------------------------------------------- rejected receipts

def _with_sales_replaced(stored: dict[str, DataFrame], new: Ledger, touched: DataFrame) -> dict[str, DataFrame]:
    """Stored tables of the tenants in ``touched``, with the sales in it taken from ``new``.

    Stored rows are found by their sale id and stay in their tasks: the archive's payloads are not shuffled.
    """
    tables = {}
    for name, rows in ledger_rows(new).items():
        sale = "id" if name == "venda" else "idvenda"
        ids = checked_broadcast(touched.select("tenant", fiscal.sale_id(*SALE_KEY).alias(sale)))
        tables[name] = staged(_of_tenants(stored[name], touched).join(ids, ["tenant", sale], "left_anti")
                              .unionByName(rows.repartitionByRange("tenant", sale)))
    return tables


def _lines_with_place(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Stored lines with ``seq`` and ``pos`` of the item that wrote them, null if its document isn't at hand."""
    places = (items.withColumnRenamed("cprod", "codproduto").groupBy(*LINE_KEY, "codproduto")
              .agg(F.min(F.struct("seq", "pos")).alias("place")))
    return lines.join(places, [*LINE_KEY, "codproduto"], "left").select(lines["*"], "place.seq", "place.pos")


def _folded_again(history: DataFrame, recovered: DataFrame, inputs: Inputs, stored: Ledger,
                  state: Ledger | None) -> Ledger:
    """The sales of ``recovered`` documents, folded from all their events in arrival order.

    Lines written earlier keep the catalog values that they were stored with.
    """
    events = LedgerEvents(history.unionByName(recovered), inputs.produto, inputs.produtoimp)
    folded = FoldedLedger(events, state)
    lines = _lines_with_place(stored.lines, ev.explode_items(history))
    new = ev.sale_lines(ev.explode_items(recovered), inputs.produto, inputs.produtoimp)
    return Ledger(folded.headers, mg.merge_lines(
        new.unionByName(conform(lines.where("seq IS NOT NULL"), schemas.LINE_EVENT)),
        state=lines.where("seq IS NULL")), folded.payments, folded.archive)


def retry_quarantine(spark: SparkSession, inputs: Inputs, run_dir: str, state_dir: str | None = None) -> Repair:
    """Gate a run's quarantined receipts again and merge those accepted now into its ledger.

    A receipt enters at its own place in the order of arrival, so a resend or
    void that landed later still applies after it. Only the sales it belongs to
    are folded again, from the parsed documents that the run kept; ``state_dir``
    is the ledger that the run started from, if any.

    The ledger is written first, then the acknowledgements of what it now holds.
    Accepted receipts leave the quarantine last, so an interrupted retry is
    simply repeated. ``added`` lists their events (``seq`` and sale key),
    ``left_out`` what stays in quarantine.
    """
    ledger_path, quarantine_path = (os.path.join(run_dir, name) for name in ("ledger", "rejected_documents"))
    documents = spark.read.parquet(os.path.join(run_dir, "documents"))
    quarantine = spark.read.schema(REJECTED).parquet(quarantine_path)
    waiting = quarantine.where(F.col("reason") == AMBIGUOUS).select(*gt.ROUTED_KEY)
    gated = staged(gt.apply_gate(documents.join(checked_broadcast(waiting), gt.ROUTED_KEY, "left_semi"), inputs.produto,
                                 inputs.produtoimp, staged).select(*STAGED_COLUMNS))
    recovered = ev.accepted(gated).dropDuplicates(gt.ROUTED_KEY)
    added = staged(ev.header_events(recovered).select("seq", *SALE_KEY))
    if added.isEmpty():
        return Repair(read_ledger(spark, ledger_path), added, quarantine)

    touched = checked_broadcast(added.select(*SALE_KEY).distinct())
    history = staged(documents.where("doc_reason IS NULL")
                     .join(checked_broadcast(quarantine.select(*gt.ROUTED_KEY)), gt.ROUTED_KEY, "left_anti")
                     .withColumn("reason", F.lit(None).cast("string"))
                     .select(*STAGED_COLUMNS, *ev.sale_key_columns())
                     .join(touched, SALE_KEY, "left_semi").select(*STAGED_COLUMNS))

    def only_touched(ledger: Ledger) -> Ledger:
        return Ledger(*[t.join(touched, SALE_KEY, "left_semi") for t in ledger.tables().values()])

    stored = read_ledger(spark, ledger_path)
    state = only_touched(read_ledger(spark, state_dir)) if state_dir else None
    again = _folded_again(history, recovered, inputs, only_touched(stored), state)
    write_ledger_tables(_with_sales_replaced(read_ledger_tables(spark, ledger_path), again, touched), ledger_path)

    # A delivery is confirmed once none of its copies is in quarantine any more.
    rest = staged(quarantine.join(recovered.select(*gt.ROUTED_KEY), gt.ROUTED_KEY, "left_anti"))
    outbox_path = os.path.join(run_dir, "ack_outbox")
    delivery = ["feed", "envelope_id"]
    acks = staged(reduce(lambda df, known: df.join(known.select(*delivery), delivery, "left_anti"),
                         [rest, inputs.ack_log, spark.read.schema("feed string, envelope_id string").parquet(outbox_path)],
                         recovered.select(*delivery).distinct()))
    acks.write.mode("append").parquet(outbox_path)
    # Static, since a tenant whose last receipt was accepted must lose its folder.
    (rest.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tenant")
     .parquet(quarantine_path))
    return Repair(read_ledger(spark, ledger_path), added, spark.read.schema(REJECTED).parquet(quarantine_path))


# ----------------------------------------------------------- lines left out

def backfill_dropped_lines(spark: SparkSession, inputs: Inputs, run_dir: str) -> Repair:
    """Add the lines of archived receipts that were left out because their product was unknown.

    Every archived sale is parsed again. An item gives a line if its number has
    none yet and its product is known now; of several with the same number the
    first counts. Receipts with a code that matches several catalog rows add
    nothing; they are listed in ``run_dir/ambiguous_receipts``. New lines are
    appended, so stored files stay as they are.
    """
    ledger_path = os.path.join(run_dir, "ledger")
    stored, tables = read_ledger(spark, ledger_path), read_ledger_tables(spark, ledger_path)
    archived = tables["vendaxml"].select("tenant", "idvenda", F.col("nfxml").alias("nfce"), "chave")
    companies = tables["venda"].select("tenant", F.col("id").alias("idvenda"), "idempresa")
    # Joined after parsing, so that a large ledger shuffles the parsed fields and not the payloads.
    with small_payload_tasks(spark):
        documents = staged(read_documents(archived)
                           .where(F.col("doc_reason").isNull() & F.col("kind").isin(*SALE_KINDS))
                           .drop("nfce").join(companies, ["tenant", "idvenda"])
                           .withColumn("seq", F.monotonically_increasing_id()))
    gated = gt.apply_gate(documents, inputs.produto, inputs.produtoimp, staged)
    missing = ev.explode_items(gated).join(stored.lines.select(*LINE_KEY), LINE_KEY, "left_anti")
    added = staged(mg.merge_lines(ev.sale_lines(missing, inputs.produto, inputs.produtoimp), cluster=True))
    vendamov_rows(added).sortWithinPartitions("tenant").write.mode("append").partitionBy("tenant").parquet(
        os.path.join(ledger_path, "vendamov"))
    skipped = write_table(gated.where(F.col("reason") == AMBIGUOUS).select(
        "tenant", "idempresa", *ev.sale_key_columns(), "chave"), os.path.join(run_dir, "ambiguous_receipts"))
    return Repair(read_ledger(spark, ledger_path), added, skipped)


# ------------------------------------------------------------- untaxed lines

def backfill_line_taxes(spark: SparkSession, inputs: Inputs, run_dir: str) -> Repair:
    """Fill the taxes of stored lines whose product got its tax profile after the sale.

    Only lines without any profile value change, and only if exactly one catalog
    row has their code. Lines whose code matches several are listed in
    ``run_dir/untaxed_lines``. ``added`` holds the changed lines; the tenants
    that have some get their line table written anew.
    """
    ledger_path = os.path.join(run_dir, "ledger")
    tables = read_ledger_tables(spark, ledger_path)
    lines, line_id = tables["vendamov"], ["tenant", "idvenda", "item"]
    untaxed = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in PROFILE])
    profiles = staged(gt.join_tax_profiles(inputs.produto, inputs.produtoimp).groupBy("tenant", "codproduto").agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.any_value(F.struct(*[F.col(theirs).alias(ours) for ours, theirs in PROFILE.items()])).alias("profile")))
    found = staged(lines.where(untaxed).join(checked_broadcast(profiles), ["tenant", "codproduto"]))
    filled = found.where("catalog_rows = 1").withColumns({c: F.col("profile")[c] for c in PROFILE}).where(~untaxed)
    changed = filled.withColumns(
        {tax: ev.line_tax(F.col(rate), F.col("subtotal")) for tax, rate in TAXES.items()}).select(*lines.columns)
    left_out = write_table(with_sale_key(found.where("catalog_rows > 1"), tables["venda"])
                           .select(*LINE_KEY, "codproduto", "catalog_rows"), os.path.join(run_dir, "untaxed_lines"))
    if not changed.isEmpty():
        # Taxed lines can't change, so only the others are compared.
        whole = _of_tenants(lines, changed)
        others = whole.where(untaxed).join(changed.select(*line_id), line_id, "left_anti").unionByName(changed)
        write_ledger_tables({"vendamov": staged(whole.where(~untaxed).unionByName(others)
                                                .repartitionByRange("tenant", "idvenda"))}, ledger_path)
    return Repair(read_ledger(spark, ledger_path), conform(with_sale_key(changed, tables["venda"]), schemas.LINE_LEDGER),
                  left_out)
