"""Repairs of a stored ledger against a run that had the right catalog from the start."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from razao.operators.gate import rejected_documents
from razao.plans import repairs
from razao.plans.ledger import run_sync
from razao.schemas import SALE_KEY
from razao.sources.ledger_store import small_payload_tasks, vendaxml_rows, write_ledger_tables
from razao.sources.tables import load_inputs
from tests.conftest import data_dir
from tests.row_model import Model, attr, child, children, decode, parse, sale_inf, text


def bag(df):
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def bags(result):
    return {name: bag(df) for name, df in result.ledger.tables().items()}


@pytest.fixture(scope="module")
def right(spark, tmp_path_factory):
    """Inputs with the right catalog, and what a run from the start makes of them."""
    inputs = load_inputs(spark, data_dir("sf0.01"))
    return inputs, run_sync(spark, inputs, str(tmp_path_factory.mktemp("right")))


def test_retried_receipts_enter_at_their_own_place(spark, right, tmp_path):
    inputs, expected = right
    # Made up for the test: every third product is registered a second time, so that many receipts are rejected.
    again = inputs.produto.where("id % 3 = 0").withColumn("id", F.col("id") + 10_000_000)
    first = run_sync(spark, replace(inputs, produto=inputs.produto.unionByName(again)), str(tmp_path))
    assert first.rejects.count() > expected.rejects.count() + 50
    result = repairs.retry_quarantine(spark, inputs, str(tmp_path))
    assert bags(result) == bags(expected)
    assert bag(result.left_out) == bag(expected.rejects)
    assert bag(spark.read.parquet(f"{tmp_path}/ack_outbox")) == bag(expected.acks)
    assert result.added.count() > 50

    second = repairs.retry_quarantine(spark, inputs, str(tmp_path))
    assert second.added.isEmpty() and bags(second) == bags(expected)
    assert bag(spark.read.parquet(f"{tmp_path}/ack_outbox")) == bag(expected.acks)


def test_retry_keeps_a_ledger_stored_earlier(spark, right, tmp_path):
    inputs, expected = right
    again = inputs.produto.where("id % 3 = 0").withColumn("id", F.col("id") + 10_000_000)
    middle = inputs.envelopes.agg((F.min("seq") + F.max("seq")) / 2).first()[0]
    run_sync(spark, inputs.with_envelopes(inputs.envelopes.where(F.col("seq") <= middle)), f"{tmp_path}/old")
    later = inputs.with_envelopes(inputs.envelopes.where(F.col("seq") > middle))
    run_sync(spark, replace(later, produto=inputs.produto.unionByName(again)), f"{tmp_path}/new",
             f"{tmp_path}/old/ledger")
    result = repairs.retry_quarantine(spark, later, f"{tmp_path}/new", f"{tmp_path}/old/ledger")
    assert bags(result) == bags(expected)


def test_lines_of_late_products_come_from_archived_receipts(spark, right, tmp_path):
    inputs, _ = right
    first = run_sync(spark, replace(inputs, produto=inputs.produto.where("id % 3 != 0")), str(tmp_path))
    def key(r):
        return tuple(r[c] for c in SALE_KEY)

    stored, before = {(key(r), r.item) for r in first.ledger.lines.collect()}, bags(first)
    catalog, expected, skipped = Model(data_dir("sf0.01")), {}, set()
    for row in first.ledger.archive.collect():
        kind, root = parse(decode(row.nfxml))
        if kind == "void":
            continue
        items = children(sale_inf(kind, root), "det")
        codes = [text(child(d, "prod"), "cProd") for d in items]
        if any(catalog.catalog_rows.get((row.tenant, code), 0) > 1 for code in codes):
            skipped.add(key(row))
            continue
        for d, code in zip(items, codes):
            place = (key(row), 1 if len(items) == 1 else int(attr(d, "nItem")))
            if place not in stored and (row.tenant, code) in catalog.catalog_rows:
                expected.setdefault(place, (code, text(child(d, "prod"), "vProd")))
    result = repairs.backfill_dropped_lines(spark, inputs, str(tmp_path))
    assert {(key(r), r.item): (r.codproduto, str(r.subtotal)) for r in result.added.collect()} == expected
    assert len(expected) > 100 and {key(r) for r in result.left_out.collect()} == skipped
    after = bags(result)
    assert after.pop("vendamov") == before.pop("vendamov") + bag(result.added) and after == before
    assert repairs.backfill_dropped_lines(spark, inputs, str(tmp_path)).added.isEmpty()


def test_late_profiles_tax_stored_lines(spark, right, tmp_path):
    inputs, expected = right
    first = run_sync(spark, replace(inputs, produtoimp=inputs.produtoimp.where("idproduto % 3 != 0")), str(tmp_path))
    before = bags(first)
    result = repairs.backfill_line_taxes(spark, inputs, str(tmp_path))
    assert result.added.count() > 100
    sales = expected.ledger.headers.where("NOT canrejeicao").select(*SALE_KEY)
    known = expected.ledger.lines.select(*SALE_KEY, "item")
    assert bag(result.ledger.lines.join(known, [*SALE_KEY, "item"], "left_semi").join(sales, SALE_KEY, "left_semi")) \
        == bag(expected.ledger.lines.join(sales, SALE_KEY, "left_semi"))
    after = bags(result)
    assert after.pop("vendamov").total() == before.pop("vendamov").total() and after == before
    assert repairs.backfill_line_taxes(spark, inputs, str(tmp_path)).added.isEmpty()


def test_archived_payloads_of_one_file_are_parsed_in_many_tasks(spark, tmp_path):
    # Made up for the test: payloads of random hex digits, which hardly compress.
    noise = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(400)])
    archive = spark.range(600).coalesce(1).select(
        F.lit("t").alias("tenant"), F.lit(1).cast("bigint").alias("idempresa"),
        F.col("id").cast("string").alias("documento"), F.lit("001").alias("caixa"),
        F.col("id").cast("string").alias("numccf"), F.lit(None).cast("timestamp_ntz").alias("datanf"),
        *[F.lit("").alias(c) for c in ("chave", "status", "motivo")], noise.alias("nfxml"))
    write_ledger_tables({"vendaxml": vendaxml_rows(archive)}, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/vendaxml")
    with small_payload_tasks(spark):
        tasks = stored.groupBy(F.spark_partition_id()).agg(F.count("nfxml").alias("n")).collect()
    assert len(tasks) > 1 and sum(r.n for r in tasks) == 600


def test_quarantine_tasks_hold_few_tenants(spark):
    # Made up for the test: 20 tenants with 50 rejected envelopes each, all landed twice.
    gated = spark.range(1000).withColumns({
        "seq": F.col("id"), "tenant": F.concat(F.lit("t"), F.col("id") % 20), "idempresa": F.lit(1),
        "feed": F.lit("treated"), "envelope_id": F.col("id").cast("string"), "reason": F.lit("bad_value"), "nfce": F.lit("x")})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = (rejected_documents(gated.unionByName(gated), cluster=True)
                .select("seq", "tenant", F.spark_partition_id().alias("task")).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    tasks = {r.task for r in rows}
    assert sorted(r.seq for r in rows) == list(range(1000)) and len(tasks) > 1
    assert len({(r.task, r.tenant) for r in rows}) < 20 + len(tasks)
