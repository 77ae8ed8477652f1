"""Keep the ledger current as envelopes land: Structured Streaming with ``foreachBatch``.

Design:

* **Source.** Landed envelope files (Parquet, declared schema) read as a
  stream, oldest first, a bounded number of files per micro-batch. Progress
  lives in the query's checkpoint, so a restart resumes after the last
  committed batch.
* **Per micro-batch.** Master tables are re-read, the batch is routed, parsed
  and gated exactly as in the batch job, and its outputs are written under
  ``batch_id=N`` folders in a fixed order: ledger events, then rejects, then
  acknowledgements (only after that batch's ledger rows). Each folder is
  overwritten on a retry, so a retried batch writes the same files again and
  nothing is duplicated.
* **Ledger.** Events are stored after enrichment, so a line keeps the
  catalog values of the batch that first wrote it. The ledger is the keyed
  fold of all stored events (:mod:`razao.operators.merge`), which is
  insensitive to how events were split into batches and to repeats; no
  watermark is used, so a void reaches a sale of any age.
* **Daily totals.** Each batch writes, per company-day, the change its events
  make to live sales: the fold of the touched sale keys after the batch minus
  the fold before it. Summing the changes gives current totals and corrects
  past days when voids, resends or late receipts arrive.
* **Compaction.** Every ``compact_every`` batches all that was stored so far
  is written as a snapshot: the four ledger tables, daily totals, rejects and
  acknowledgements. It counts from the moment the index names it, so readers
  never see an unfinished one. They then need only the latest snapshot and the
  batches after it. A batch always uses a snapshot strictly older than itself,
  so a retried batch computes the same changes; what even the snapshot before
  the latest one covers is removed, if this run wrote it. Snapshot rows count as earlier than every later event,
  which holds because envelopes are streamed in ``seq`` order; without
  compaction (``compact_every=None``) batches may arrive in any order.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from razao import schemas
from razao.functions.frames import conform, empty_frame
from razao.functions.values import utc_hour_start
from razao.operators import gate as gt
from razao.operators import merge as mg
from razao.operators import reports as rp
from razao.plans.ledger import STAGED_COLUMNS, LedgerEvents, routes_of
from razao.schemas import SALE_KEY
from razao.sources.feed_responses import bad_response_files, deliveries_of, response_envelopes, response_stream
from razao.sources.ledger_store import CODEC, Ledger, remove_folder
from razao.sources.tables import Inputs, load_masters

EVENT_TABLES = {
    "headers": schemas.HEADER_EVENT,
    "lines": schemas.LINE_EVENT,
    "payments": schemas.PAYMENT_EVENT,
    "archive": schemas.ARCHIVE_EVENT,
}
REJECT_ROWS = ("seq bigint, tenant string, idempresa bigint, feed string, envelope_id string, "
               "reason string, nfce string, polled_at timestamp")
TOTALS = ("tenant string, idempresa bigint, day date, sales bigint, valor decimal(25,2), "
          "desconto decimal(25,2), estadual decimal(25,2), federal decimal(25,2)")
STORED_TABLES = {**EVENT_TABLES, "rejects": REJECT_ROWS, "acks": schemas.ACKS,
                 "totals_delta": TOTALS}
SNAPSHOT_TABLES = {
    "headers": schemas.HEADER_LEDGER,
    "lines": schemas.LINE_LEDGER,
    "payments": schemas.PAYMENT_LEDGER,
    "archive": schemas.ARCHIVE_LEDGER,
}
SNAPSHOT_INDEX = "upto bigint"
LAST_NUMBER = "seq bigint"
BAD_RESPONSES = "file string, feed string, remote_id bigint, hour string"
REJECT_KEY = ["seq", "tenant", "idempresa"]
TOTALS_KEY = ["tenant", "idempresa", "day"]


def envelope_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed envelope files as a stream, oldest first, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schemas.ENVELOPES)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False)
            .parquet(landing_dir))


@dataclass
class LedgerStore:
    """Folder layout of a streaming ledger."""

    root: str

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def batch_path(self, table: str, batch_id: int) -> str:
        return self.path(table, f"batch_id={batch_id}")

    def create(self, spark: SparkSession) -> None:
        """Create every table empty (as batch -1) unless it exists, so reads never fail."""
        for table, ddl in STORED_TABLES.items():
            (empty_frame(spark, ddl).write.mode("ignore")
             .parquet(self.batch_path(table, -1)))
        empty_frame(spark, SNAPSHOT_INDEX).write.mode("ignore").parquet(self.path("snapshot_index"))

    def latest_snapshot(self, spark: SparkSession, before: int | None = None) -> int | None:
        """Last batch covered by a snapshot (only snapshots older than ``before``)."""
        index = spark.read.schema(SNAPSHOT_INDEX).parquet(self.path("snapshot_index"))
        if before is not None:
            index = index.where(F.col("upto") < before)
        return index.agg(F.max("upto")).first()[0]

    def read_snapshot(self, spark: SparkSession, upto: int) -> Ledger:
        frames = {name: spark.read.schema(ddl).parquet(self.path("snapshots", f"upto={upto}", name))
                  for name, ddl in SNAPSHOT_TABLES.items()}
        return Ledger(**frames)

    def batches_between(self, spark: SparkSession, table: str, after: int | None,
                        upto: int | None) -> DataFrame:
        """What batches in ``(after, upto]`` wrote to ``table``; open ends are unbounded."""
        reader = spark.read.schema(f"{STORED_TABLES[table]}, batch_id bigint")
        if upto is None:
            df = reader.parquet(self.path(table))
            return df if after is None else df.where(F.col("batch_id") > after)
        # Naming the folders spares each micro-batch from listing all earlier ones.
        first = 0 if after is None else after + 1
        folders = [self.batch_path(table, n) for n in (-1, *range(first, upto + 1))]
        return reader.option("basePath", self.path(table)).parquet(*folders)

    def rows_so_far(self, spark: SparkSession, table: str, upto: int | None = None,
                    snapshot: int | None = None) -> DataFrame:
        """Rejects, acknowledgements or changes of totals: a snapshot's and those of the batches after it."""
        later = self.batches_between(spark, table, snapshot, upto).drop("batch_id")
        if snapshot is None:
            return later
        return later.unionByName(spark.read.schema(STORED_TABLES[table]).parquet(
            self.path("snapshots", f"upto={snapshot}", table)))

    def fold(self, spark: SparkSession, upto: int | None = None,
             snapshot: int | None = None, keys: DataFrame | None = None,
             tables: tuple[str, ...] = ("headers", "lines", "payments", "archive")) -> Ledger:
        """The ledger after batch ``upto``: a snapshot plus the event batches after it.

        ``keys`` restricts the fold to some sale keys (a semi join on both the
        snapshot and the events).
        """
        state = self.read_snapshot(spark, snapshot) if snapshot is not None else None
        ev = {name: self.batches_between(spark, name, snapshot, upto) for name in tables}
        if keys is not None:
            ev = {n: df.join(keys, SALE_KEY, "left_semi") for n, df in ev.items()}
            if state is not None:
                state = Ledger(*[df.join(keys, SALE_KEY, "left_semi")
                                 for df in state.tables().values()])
        headers = ev.get("headers", self.batches_between(spark, "headers", snapshot, upto))
        voids = mg.void_keys(headers)
        out = {}
        if "headers" in tables:
            out["headers"] = mg.merge_headers(headers, state.headers if state else None)
        if "lines" in tables:
            out["lines"] = mg.merge_lines(ev["lines"], voids, state.lines if state else None)
        if "payments" in tables:
            out["payments"] = mg.merge_payments(ev["payments"], voids,
                                                state.payments if state else None)
        if "archive" in tables:
            out["archive"] = mg.merge_archive(ev["archive"], state.archive if state else None)
        return Ledger(**{n: out.get(n) for n in SNAPSHOT_TABLES})

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write all that is stored up to batch ``upto`` as a snapshot, then name it in the index.

        A snapshot already named there is complete and stays as it is.
        """
        if self.latest_snapshot(spark) == upto:
            return
        previous = self.latest_snapshot(spark, before=upto)
        ledger = self.fold(spark, upto=upto, snapshot=previous, tables=("headers", "lines", "payments"))
        ledger.archive = mg.merge_stored_archive(
            self.batches_between(spark, "archive", previous, upto),
            None if previous is None else self.read_snapshot(spark, previous).archive)
        frames = {name: getattr(ledger, name) for name in SNAPSHOT_TABLES}
        frames["rejects"] = self.rows_so_far(spark, "rejects", upto, previous).dropDuplicates(REJECT_KEY)
        frames["acks"] = self.rows_so_far(spark, "acks", upto, previous).distinct()
        frames["totals_delta"] = sum_totals(self.rows_so_far(spark, "totals_delta", upto, previous))
        for name, df in frames.items():
            _write(df, self.path("snapshots", f"upto={upto}", name))
        (spark.createDataFrame([(upto,)], SNAPSHOT_INDEX).write.mode("append")
         .parquet(self.path("snapshot_index")))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("compression", CODEC).parquet(path)


def sum_totals(changes: DataFrame) -> DataFrame:
    """Add up changes of daily totals; days whose sales all went stay, with zeros."""
    values = [c for c in schemas.column_names(TOTALS) if c not in TOTALS_KEY]
    return conform(changes.groupBy(*TOTALS_KEY).agg(*[F.sum(c).alias(c) for c in values]), TOTALS)


def _staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` (overwriting a retried batch's copy) and read it back."""
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class LedgerStreamJob:
    """The ``foreachBatch`` handler of the streaming ledger."""

    def __init__(self, masters_dir: str, out_dir: str, compact_every: int | None = 20):
        self.masters_dir = masters_dir
        self.store = LedgerStore(out_dir)
        self.compact_every = compact_every
        self.written: set[int] = set()      # batches of this run whose folders are still there

    def create(self, spark: SparkSession) -> None:
        """Create the tables that the first batch reads."""
        self.store.create(spark)

    def masters(self, spark: SparkSession, batch: DataFrame) -> Inputs:
        """Master tables re-read for this micro-batch, with the batch as envelopes."""
        return load_masters(spark, self.masters_dir, batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        inputs = self.masters(spark, batch)
        store = self.store
        routed = gt.routed_documents(batch, routes_of(inputs))
        staged = _staged(routed, store.batch_path("documents", batch_id))
        gated = gt.apply_gate(
            staged, inputs.produto, inputs.produtoimp,
            lambda hits: _staged(hits, store.batch_path("ambiguous", batch_id))
        ).select(*STAGED_COLUMNS)

        events = LedgerEvents(gated, inputs.produto, inputs.produtoimp)
        frames = {"headers": events.headers, "lines": events.lines,
                  "payments": events.payments, "archive": events.archive}
        for name, df in frames.items():
            _write(df.select(*schemas.column_names(EVENT_TABLES[name])),
                   store.batch_path(name, batch_id))

        rejects = (gated.where(F.col("reason").isNotNull())
                   .select(*schemas.column_names(REJECT_ROWS))
                   .dropDuplicates(["seq", "tenant", "idempresa"]))
        _write(rejects, store.batch_path("rejects", batch_id))

        # Ids delivered again are listed again; stream_acks gives each once.
        _write(gt.ack_outbox(gated, inputs.ack_log), store.batch_path("acks", batch_id))

        self.write_totals_delta(spark, batch_id)
        for name in ("documents", "ambiguous"):
            remove_folder(spark, store.batch_path(name, batch_id))
        self.written.add(batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            store.compact(spark, batch_id)
            self.remove_covered(spark, store.latest_snapshot(spark, before=batch_id))

    def remove_covered(self, spark: SparkSession, upto: int | None) -> None:
        """Remove this run's batches up to ``upto``, which a snapshot covers that is no longer the latest."""
        for batch_id in [n for n in self.written if upto is not None and n <= upto]:
            for table in STORED_TABLES:
                remove_folder(spark, self.store.batch_path(table, batch_id))
            if batch_id < upto:
                remove_folder(spark, self.store.path("snapshots", f"upto={batch_id}"))
            self.written.remove(batch_id)

    def write_totals_delta(self, spark: SparkSession, batch_id: int) -> None:
        """Change this batch makes to live daily totals of the sale keys it touched."""
        store = self.store
        snapshot = store.latest_snapshot(spark, before=batch_id)
        touched = (store.batches_between(spark, "headers", batch_id - 1, batch_id)
                   .select(*SALE_KEY).distinct())
        before = store.fold(spark, batch_id - 1, snapshot, touched, ("headers",)).headers
        after = store.fold(spark, batch_id, snapshot, touched, ("headers",)).headers
        cols = ["sales", "valor", "desconto", "estadual", "federal"]
        negated = (rp.daily_sales_by_company(before)
                   .select("tenant", "idempresa", "day", *[(-F.col(c)).alias(c) for c in cols]))
        delta = sum_totals(rp.daily_sales_by_company(after).unionByName(negated))
        _write(delta, store.batch_path("totals_delta", batch_id))


class ResponseStreamJob(LedgerStreamJob):
    """The same for landed feed responses, whose deliveries are numbered on from the batch before.

    Each batch stores the last number it gave. A retried batch starts from its
    predecessor's again, so it gives the same numbers.
    """

    def create(self, spark: SparkSession) -> None:
        super().create(spark)
        (spark.createDataFrame([(0,)], LAST_NUMBER).write.mode("ignore")
         .parquet(self.store.batch_path("arrivals", -1)))
        empty_frame(spark, BAD_RESPONSES).write.mode("ignore").parquet(self.store.batch_path("bad_responses", -1))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, store = batch.sparkSession, self.store
        folder = store.batch_path("responses", batch_id)
        deliveries = _staged(deliveries_of(batch), os.path.join(folder, "deliveries"))
        bad = bad_response_files(deliveries)
        if not bad.isEmpty():
            _write(bad, store.batch_path("bad_responses", batch_id))
        after = spark.read.schema(LAST_NUMBER).parquet(store.batch_path("arrivals", batch_id - 1)).first()[0]
        envelopes = response_envelopes(deliveries, folder, after)
        last = envelopes.agg(F.max("seq")).first()[0] or after
        _write(spark.createDataFrame([(last,)], LAST_NUMBER), store.batch_path("arrivals", batch_id))
        super().__call__(envelopes, batch_id)
        remove_folder(spark, folder)


def start_ledger_stream(spark: SparkSession, landing_dir: str, masters_dir: str, out_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 1,
                        available_now: bool = True,
                        processing_time: str = "25 seconds",
                        compact_every: int | None = 20, responses: bool = False) -> StreamingQuery:
    """Start the streaming ledger over ``landing_dir``.

    It holds envelope files, or with ``responses`` the feed's JSON responses
    as they landed, hour after hour.

    ``available_now`` processes what has landed and stops (tests, catch-up
    runs); otherwise the query polls on ``processing_time``, the schedule the
    feed is polled on. Every ``compact_every`` batches the ledger so far is
    written as a snapshot.
    """
    job = (ResponseStreamJob if responses else LedgerStreamJob)(masters_dir, out_dir, compact_every)
    job.create(spark)
    source = response_stream if responses else envelope_stream
    writer = (source(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(job)
              .option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def stream_ledger(spark: SparkSession, out_dir: str) -> Ledger:
    """The current ledger: the latest snapshot folded with every later event batch."""
    store = LedgerStore(out_dir)
    return store.fold(spark, snapshot=store.latest_snapshot(spark))


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """All quarantined envelopes so far, one row per routed envelope."""
    store = LedgerStore(out_dir)
    return store.rows_so_far(spark, "rejects", snapshot=store.latest_snapshot(spark)).dropDuplicates(REJECT_KEY)


def stream_bad_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    """Response files so far that were not valid JSON."""
    return spark.read.schema(BAD_RESPONSES).parquet(LedgerStore(out_dir).path("bad_responses"))


def stream_acks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Envelopes to confirm so far: stored, and rejected in no batch.

    An id can be delivered twice with different outcomes. It is left out
    then, as in a batch run, however the deliveries fall into batches.
    """
    store = LedgerStore(out_dir)
    snapshot = store.latest_snapshot(spark)
    rejected = store.rows_so_far(spark, "rejects", snapshot=snapshot).select("feed", "envelope_id")
    return (store.rows_so_far(spark, "acks", snapshot=snapshot).distinct()
            .join(rejected, ["feed", "envelope_id"], "left_anti"))


def stream_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current live daily totals per company: the sum of every batch's changes."""
    store = LedgerStore(out_dir)
    changes = store.rows_so_far(spark, "totals_delta", snapshot=store.latest_snapshot(spark))
    return sum_totals(changes).where(F.col("sales") > 0)


def stream_reject_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected routed envelopes per UTC landing hour, company and reason."""
    rejects = stream_rejects(spark, out_dir)
    return (rejects.groupBy(utc_hour_start("polled_at").alias("window_start"),
                            "tenant", "idempresa", "reason")
            .agg(F.count(F.lit(1)).alias("rejects")))
