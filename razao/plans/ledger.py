"""The receipt-to-ledger job: route, parse, gate, build events, fold, write.

Plan of one batch run, and why it holds at scale:

1. **Route and parse** (narrow). The route table is master data, broadcast
   after a size check; each envelope is decoded and parsed once in the same
   stage, with its document-level faults. No shuffle touches the payloads.
2. **Stage**. The routed, parsed documents are written once as a Parquet
   table in the run's folder. That cuts the lineage (a lost executor re-reads
   the table, never re-parses the feed), and the catalog check and the six
   outputs below read it instead of parsing again.
3. **Gate**. The catalog check explodes item codes (four narrow columns) of
   the staged documents against the broadcast set of ambiguous codes; only
   the envelopes it hits are joined back, a small set that adaptive execution
   broadcasts once its size is measured.
4. **Events and fold**. Header, line, payment and archive events are
   projections of the staged table; each ledger table is one ``groupBy`` on
   the sale key with map-side-combining ``min_by``/``max_by``.
5. **Write** the four tables partitioned by tenant, then the quarantine, then
   the acknowledgement outbox -- acknowledgements only after the ledger write
   succeeded.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.operators import events as ev
from razao.operators import gate as gt
from razao.operators import merge as mg
from razao.operators.routing import company_routes
from razao.session import work_dir
from razao.sources.ledger_store import Ledger, path_exists, read_ledger, remove_folder, write_ledger, write_table
from razao.sources.feed_responses import (bad_response_files, deliveries_of, many_files_per_task, read_responses,
                                          response_envelopes)
from razao.sources.tables import Inputs

# Columns of a gated document kept for the event builders.
STAGED_COLUMNS = ["seq", "tenant", "idempresa", "feed", "envelope_id", "remote_id",
                  "polled_at", "nfce", "kind", "inf", "prot", "inut", "reason"]


class LedgerEvents:
    """What gated documents do to each ledger table.

    Events are built when first asked for, so that a report on headers never
    joins items to the product catalog.
    """

    def __init__(self, gated: DataFrame, produto: DataFrame, produtoimp: DataFrame):
        self.gated, self.produto, self.produtoimp = gated, produto, produtoimp

    @cached_property
    def headers(self) -> DataFrame:
        return ev.header_events(self.gated)

    @cached_property
    def lines(self) -> DataFrame:
        return ev.sale_lines(ev.explode_items(self.gated), self.produto, self.produtoimp)

    @cached_property
    def payments(self) -> DataFrame:
        return ev.sale_payments(self.gated)

    @cached_property
    def archive(self) -> DataFrame:
        return ev.archive_events(self.gated)

    @cached_property
    def voids(self) -> DataFrame:
        return mg.void_keys(self.headers)


class FoldedLedger(Ledger):
    """Events folded over an optional existing ledger; each table is planned when first asked for.

    ``cluster`` range-partitions the fold by sale key, for a ledger about to
    be written partitioned by tenant.
    """

    def __init__(self, events: LedgerEvents, state: Ledger | None = None, cluster: bool = False):
        self.events, self.state, self.cluster = events, state, cluster

    @cached_property
    def headers(self) -> DataFrame:
        return mg.merge_headers(self.events.headers, self.state and self.state.headers, self.cluster)

    @cached_property
    def lines(self) -> DataFrame:
        return mg.merge_lines(self.events.lines, self.events.voids,
                              self.state and self.state.lines, self.cluster)

    @cached_property
    def payments(self) -> DataFrame:
        return mg.merge_payments(self.events.payments, self.events.voids,
                                 self.state and self.state.payments, self.cluster)

    @cached_property
    def archive(self) -> DataFrame:
        return mg.merge_archive(self.events.archive, self.state and self.state.archive, self.cluster)


def routes_of(inputs: Inputs) -> DataFrame:
    return company_routes(inputs.tenants, inputs.empresa, inputs.configcaixa,
                          inputs.company_directory)


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the checkpoint root and read it back.

    That cuts the lineage, and later reads take only the columns they need.
    """
    return write_table(df, work_dir(df.sparkSession, "staged"))


def gate(inputs: Inputs, stage: Callable[[DataFrame], DataFrame] = staged,
         payload: bool = True, fingerprint: bool = False) -> DataFrame:
    """Routed, parsed and gated documents (``reason`` null means accepted).

    ``stage`` writes the parsed documents once; the catalog check and every consumer then
    read that instead of parsing the feed again. With ``payload=False`` the
    raw base64 payload is dropped before staging (``nfce`` is null), for
    callers that never read it: the staged copy then holds parsed fields only.
    ``fingerprint`` puts the payload's hash in its place, for callers that
    only compare payloads.
    """
    routed = gt.routed_documents(inputs.envelopes, routes_of(inputs))
    if fingerprint:
        routed = routed.withColumn("nfce", F.sha2("nfce", 256))
    elif not payload:
        routed = routed.withColumn("nfce", F.lit(None).cast("string"))
    routed = stage(routed)
    return gt.apply_gate(routed, inputs.produto, inputs.produtoimp, stage).select(*STAGED_COLUMNS)


def ledger_of(inputs: Inputs, payload: bool = True, cluster: bool = False) -> Ledger:
    """The final ledger of all envelopes from empty state, without writing it.

    With ``payload=False`` the archive's ``nfxml`` is left null, which spares
    reports that never read the raw documents from staging them. ``cluster``
    is for a ledger about to be written.
    """
    gated = gate(inputs, payload=payload)
    return FoldedLedger(LedgerEvents(gated, inputs.produto, inputs.produtoimp), cluster=cluster)


@dataclass
class RunResult:
    """Paths and read-back frames of one synchronisation run."""

    out_dir: str
    ledger: Ledger
    rejects: DataFrame
    acks: DataFrame


def write_run(spark: SparkSession, routed: DataFrame, inputs: Inputs, out_dir: str,
              state_dir: str | None = None) -> RunResult:
    """Stage parsed documents, fold and write the ledger, then rejects, then acknowledgements."""
    documents = write_table(routed, os.path.join(out_dir, "documents"))
    gated = gt.apply_gate(
        documents, inputs.produto, inputs.produtoimp,
        lambda hits: write_table(hits, os.path.join(out_dir, "ambiguous_documents"))
    ).select(*STAGED_COLUMNS)
    state = read_ledger(spark, state_dir) if state_dir else None
    ledger = FoldedLedger(LedgerEvents(gated, inputs.produto, inputs.produtoimp), state, cluster=True)
    ledger_path = os.path.join(out_dir, "ledger")
    write_ledger(ledger, ledger_path)
    rejects = write_table(gt.rejected_documents(gated, cluster=True),
                          os.path.join(out_dir, "rejected_documents"), partition_by="tenant")
    acks = write_table(gt.ack_outbox(gated, inputs.ack_log), os.path.join(out_dir, "ack_outbox"))
    return RunResult(out_dir, read_ledger(spark, ledger_path), rejects, acks)


def run_sync(spark: SparkSession, inputs: Inputs, out_dir: str,
             state_dir: str | None = None) -> RunResult:
    """Synchronise all companies: ledger, quarantine and outbox under ``out_dir``.

    With ``state_dir`` the events are merged into the ledger stored there (an
    earlier snapshot, read as state and never overwritten); otherwise the
    ledger is folded from empty state. Envelope rows equal in ``seq`` count
    once, the same input always gives the same output, and the order of the
    input files does not matter: every fold orders by ``seq``.
    """
    routed = gt.routed_documents(inputs.envelopes, routes_of(inputs))
    return write_run(spark, routed, inputs, out_dir, state_dir)


def sync_responses(spark: SparkSession, masters: Inputs, landed: str, out_dir: str,
                   state_dir: str | None = None) -> RunResult:
    """Synchronise all companies from landed feed responses; ``masters`` gives the other tables.

    Responses that are not valid JSON are listed in ``out_dir/bad_responses``
    and don't stop the run. Each file is parsed once: the deliveries are
    written to a work folder, which is removed when the run is done.
    """
    folder = work_dir(spark, "responses")
    with many_files_per_task(spark):
        deliveries = write_table(deliveries_of(read_responses(spark, landed)), os.path.join(folder, "deliveries"))
    write_table(bad_response_files(deliveries), os.path.join(out_dir, "bad_responses"))
    result = run_sync(spark, masters.with_envelopes(response_envelopes(deliveries, folder)), out_dir, state_dir)
    remove_folder(spark, folder)
    return result


def sync_company(spark: SparkSession, inputs: Inputs, tenant: str, serial: str,
                 out_dir: str, state_dir: str | None = None) -> RunResult:
    """On-demand run for the company of one terminal (``tenant``, ``serial``).

    When the terminal is an NFC-e terminal of an eligible company that
    resolves to a feed id, only that company's envelopes are processed,
    exactly as the full run would. With ``state_dir``, the ledger stored there
    is read as state, and ``out_dir`` gets a new snapshot of it in which only
    that company's rows change. Without it, the new ledger holds that company
    alone. Refuses an ``out_dir`` that already holds a ledger, since writing
    there would replace other companies of the tenant, and a serial that
    several companies of the tenant use.
    """
    if path_exists(spark, os.path.join(out_dir, "ledger")):
        raise ValueError(f"{out_dir} already holds a ledger; pass it as state and write to a new folder")
    terminal = (inputs.configcaixa
                .where((F.col("tenant") == F.lit(tenant)) & (F.col("serial") == F.lit(serial))
                       & (F.col("equipamento") == 3))
                .select("tenant", "idempresa").distinct())
    companies = [r.idempresa for r in terminal.limit(2).collect()]
    if len(companies) > 1:
        raise ValueError(f"serial {serial!r} belongs to several companies of {tenant}, such as {companies}")
    routes = routes_of(inputs).join(terminal, ["tenant", "idempresa"], "left_semi")
    routed = gt.routed_documents(inputs.envelopes, routes)
    return write_run(spark, routed, inputs, out_dir, state_dir)
