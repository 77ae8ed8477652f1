"""Keyed merges: fold ordered events into the four ledger tables.

The back office upserts one statement at a time; here the same end state is
a set-based fold. Events are ordered by ``seq`` within a sale key. Rows of an
existing ledger (``state``) count as earlier than every event: each row is
tagged with an order of ``(phase, seq[, pos])`` where state rows have phase 0
and events phase 1.

Every fold is a ``groupBy`` on the sale key (plus item or tender number) with
``min_by``/``max_by``/``bool_or`` aggregates. These combine map-side, hold one
row per key per task, and are insensitive to duplicated events, so a repeated
micro-batch or a row landed twice changes nothing. Sale keys are
high-cardinality, so no single key can hold a large share of the events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao import schemas
from razao.functions.frames import BROADCAST_BYTE_LIMIT, conform, size_in_bytes
from razao.schemas import SALE_KEY

STATE_PHASE = 0
EVENT_PHASE = 1


def _order(*cols: str) -> Column:
    return F.struct(F.col("_phase"), *[F.col(c) for c in cols])


def _clustered(rows: DataFrame, cluster: bool) -> DataFrame:
    """Shuffle by sale-key range instead of hash when the result will be written by tenant.

    The fold needs one shuffle either way; a range shuffle leaves every task
    with a contiguous run of tenants (a busy tenant spread over many tasks by
    the sampled bounds), so a tenant-partitioned write makes about one file
    per task instead of one per task and tenant.
    """
    return rows.repartitionByRange(*SALE_KEY) if cluster else rows


def _as_state(state: DataFrame | None, ddl: str, order_cols: list[str]) -> DataFrame | None:
    if state is None:
        return None
    df = conform(state, ddl).withColumn("_phase", F.lit(STATE_PHASE))
    for c in order_cols:
        df = df.withColumn(c, F.lit(None).cast("bigint" if c == "seq" else "int"))
    return df


def _as_events(events: DataFrame, ddl: str, extra: list[str]) -> DataFrame:
    cols = schemas.column_names(ddl) + [c for c in extra if c not in schemas.column_names(ddl)]
    return events.select(*cols).withColumn("_phase", F.lit(EVENT_PHASE))


def merge_headers(events: DataFrame, state: DataFrame | None = None,
                  cluster: bool = False) -> DataFrame:
    """Header ledger: the first event sets every column, the last sets ``cancelado``.

    So a sale then a void keeps the sale's amounts with ``cancelado`` true; a
    void then a sale keeps the void's zero amounts and ``canrejeicao`` with
    ``cancelado`` false; a resend changes nothing but the flag.
    """
    value_cols = [c for c in schemas.column_names(schemas.HEADER_LEDGER) if c not in SALE_KEY]
    ev = _as_events(events, schemas.HEADER_LEDGER, ["seq"])
    st = _as_state(state, schemas.HEADER_LEDGER, ["seq"])
    rows = _clustered(ev if st is None else st.unionByName(ev), cluster)
    order = _order("seq")
    folded = rows.groupBy(*SALE_KEY).agg(
        F.min_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("first"),
        F.max_by(F.col("cancelado"), order).alias("last_cancelado"))
    out = folded.select(*SALE_KEY,
                        *[F.col("first")[c].alias(c) for c in value_cols if c != "cancelado"],
                        F.col("last_cancelado").alias("cancelado"))
    return conform(out, schemas.HEADER_LEDGER)


def void_keys(header_events: DataFrame) -> DataFrame:
    """``seq`` and sale key of the void events among header events.

    Only a void builds a cancelled header event; sale headers start live.
    """
    return header_events.where(F.col("cancelado")).select("seq", *SALE_KEY)


def merge_lines(events: DataFrame, voids: DataFrame | None = None,
                state: DataFrame | None = None, cluster: bool = False) -> DataFrame:
    """Line ledger: the first line written for an item number is kept for good.

    Ordered by ``(seq, pos)``: an earlier receipt's catalog values are frozen,
    two items with the same number keep the first, and a resend only adds
    item numbers not seen before. ``cancelado`` is false for every line an
    event touches: a repeated line and a void of its sale both reset it (the
    back office's behaviour; reports read cancellation from the header).
    """
    key = SALE_KEY + ["item"]
    value_cols = [c for c in schemas.column_names(schemas.LINE_LEDGER) if c not in key]
    ev = _as_events(events, schemas.LINE_LEDGER, ["seq", "pos"])
    st = _as_state(state, schemas.LINE_LEDGER, ["seq", "pos"])
    rows = _clustered(ev if st is None else st.unionByName(ev), cluster)
    order = _order("seq", "pos")
    folded = rows.groupBy(*key).agg(
        F.min_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("first"),
        F.bool_or(F.col("_phase") == EVENT_PHASE).alias("touched"))
    out = folded.select(*key, *[F.col("first")[c].alias(c) for c in value_cols],
                        "touched")
    if state is not None and voids is not None:
        voided = voids.select(*SALE_KEY).distinct().withColumn("voided", F.lit(True))
        out = out.join(voided, SALE_KEY, "left").withColumn(
            "touched", F.col("touched") | F.coalesce(F.col("voided"), F.lit(False)))
    out = out.withColumn("cancelado", F.when(F.col("touched"), F.lit(False))
                         .otherwise(F.col("cancelado")))
    return conform(out, schemas.LINE_LEDGER)


def void_reset_lines(lines: DataFrame, voids: DataFrame) -> DataFrame:
    """Apply voids to existing lines: every line of a voided sale gets ``cancelado`` false.

    No line is added or removed; other columns are unchanged.
    """
    voided = voids.select(*SALE_KEY).distinct().withColumn("_voided", F.lit(True))
    return (lines.join(voided, SALE_KEY, "left")
            .withColumn("cancelado", F.when(F.col("_voided"), F.lit(False))
                        .otherwise(F.col("cancelado")))
            .drop("_voided"))


def void_delete_payments(payments: DataFrame, voids: DataFrame) -> DataFrame:
    """Payment events that survive the voids: dropped when a later void hits their sale."""
    last_void = voids.groupBy(*SALE_KEY).agg(F.max("seq").alias("_last_void"))
    return (payments.join(last_void, SALE_KEY, "left")
            .where(F.col("_last_void").isNull() | (F.col("seq") > F.col("_last_void")))
            .drop("_last_void"))


def merge_payments(events: DataFrame, voids: DataFrame,
                   state: DataFrame | None = None, cluster: bool = False) -> DataFrame:
    """Payment ledger: a void deletes earlier payments; a later resend updates amounts.

    Only payment events after the key's last void count (state rows count
    only if no new void arrived). Per ``(sale key, ntef)``: type and time from
    the earliest counting event, ``valor`` from the latest. A resend with fewer
    tenders leaves the surplus earlier ones in place.
    """
    key = SALE_KEY + ["ntef"]
    value_cols = [c for c in schemas.column_names(schemas.PAYMENT_LEDGER) if c not in key]
    ev = _as_events(events, schemas.PAYMENT_LEDGER, ["seq"])
    st = _as_state(state, schemas.PAYMENT_LEDGER, ["seq"])
    rows = ev if st is None else st.unionByName(ev)
    last_void = (voids.groupBy(*SALE_KEY).agg(F.max("seq").alias("_last_void")))
    counting = (rows.join(last_void, SALE_KEY, "left")
                .where(F.col("_last_void").isNull()
                       | ((F.col("_phase") == EVENT_PHASE) & (F.col("seq") > F.col("_last_void")))))
    counting = _clustered(counting, cluster)
    order = _order("seq")
    folded = counting.groupBy(*key).agg(
        F.min_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("first"),
        F.max_by(F.col("valor"), order).alias("last_valor"))
    out = folded.select(*key, *[F.col("first")[c].alias(c) for c in value_cols if c != "valor"],
                        F.col("last_valor").alias("valor"))
    return conform(out, schemas.PAYMENT_LEDGER)


def merge_archive(events: DataFrame, state: DataFrame | None = None,
                  cluster: bool = False) -> DataFrame:
    """Archive: the latest document of a sale key replaces every column.

    The payload is picked on its own, so that it is neither read nor shuffled
    where only the other columns are asked for.
    """
    value_cols = [c for c in schemas.column_names(schemas.ARCHIVE_LEDGER) if c not in [*SALE_KEY, "nfxml"]]
    ev = _as_events(events, schemas.ARCHIVE_LEDGER, ["seq"])
    st = _as_state(state, schemas.ARCHIVE_LEDGER, ["seq"])
    rows = _clustered(ev if st is None else st.unionByName(ev), cluster)
    folded = rows.groupBy(*SALE_KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), _order("seq")).alias("last"),
        F.max_by("nfxml", _order("seq")).alias("nfxml"))
    out = folded.select(*SALE_KEY, *[F.col("last")[c].alias(c) for c in value_cols], "nfxml")
    return conform(out, schemas.ARCHIVE_LEDGER)


def merge_stored_archive(events: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """The same archive from tables that are stored, and so are cheap to read twice.

    Most sales have one document. Only those with several are folded; all other
    documents stay in their tasks, so their payloads are not shuffled.
    """
    tables = [conform(df, schemas.ARCHIVE_LEDGER) for df in (events, state) if df is not None]
    rows = reduce(DataFrame.unionByName, tables)
    several = rows.groupBy(*SALE_KEY).agg(F.count(F.lit(1)).alias("documents")).where("documents > 1").select(*SALE_KEY)
    if size_in_bytes(several) > BROADCAST_BYTE_LIMIT:
        return merge_archive(events, state)
    several = F.broadcast(several)
    folded = merge_archive(events.join(several, SALE_KEY, "left_semi"),
                           None if state is None else state.join(several, SALE_KEY, "left_semi"))
    return rows.join(several, SALE_KEY, "left_anti").unionByName(folded)
