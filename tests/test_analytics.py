"""Anomaly scores and the demand forecast on small hand-built ledgers."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from razao import schemas
from razao.operators import analytics as an
from razao.operators import reports as rp

TENANT = "DB-SL-TEST"


def header(n, day, cancelled=False, valor="10.00", caixa="001"):
    return (TENANT, 1, str(n).rjust(6, "0"), caixa, str(n), datetime.combine(day, datetime.min.time()),
            "5102", Decimal(valor), Decimal(valor), Decimal("0"), Decimal("0"), Decimal("0"),
            Decimal("0"), cancelled, False)


def line(n, day, code, qty):
    q = Decimal(qty)
    return (TENANT, 1, str(n).rjust(6, "0"), "001", str(n), 1, day, "12:00:00", code, "X", "UN",
            q.quantize(Decimal("0.0001")), Decimal("1.0000000000"), q.quantize(Decimal("0.01")),
            None, None, "5102", "00", "01", None, None, None, None, None, None, None, None, False)


def test_demand_forecast_repeats_the_weekday_pattern(spark):
    start = date(2026, 3, 2)  # a Monday
    days = [start + timedelta(d) for d in range(28)]
    heads, lines = [], []
    for i, d in enumerate(days):
        heads.append(header(i + 1, d))
        qty = "2" if d.weekday() == 0 else "1"
        lines.append(line(i + 1, d, "P1", qty))
    h = spark.createDataFrame(heads, StructType.fromDDL(schemas.HEADER_LEDGER))
    ln = spark.createDataFrame(lines, StructType.fromDDL(schemas.LINE_LEDGER))
    got = {r.day: r.forecast_units for r in an.demand_forecast(ln, h, horizon=7).collect()}
    assert len(got) == 7
    for d, units in got.items():
        assert units == (Decimal("2") if d.weekday() == 0 else Decimal("1"))


def test_demand_forecast_of_a_short_history(spark):
    """A company that opened two weeks ago is averaged over two weeks, and its next week comes out right."""
    days = [date(2026, 3, 2) + timedelta(d) for d in range(14)]
    units = {d: str(d.weekday() + 1) for d in days}
    h = spark.createDataFrame([header(i, d) for i, d in enumerate(days)], StructType.fromDDL(schemas.HEADER_LEDGER))
    ln = spark.createDataFrame([line(i, d, "P1", units[d]) for i, d in enumerate(days)],
                               StructType.fromDDL(schemas.LINE_LEDGER))
    for seen in (7, 14):
        known = ln.where(ln.data < days[0] + timedelta(seen))
        got = {r.day: r.forecast_units for r in an.demand_forecast(known, h, horizon=7).collect()}
        assert got == {days[0] + timedelta(seen + d): Decimal(d + 1) for d in range(7)}


def test_demand_forecast_of_a_steady_product(spark):
    """Steady sales are forecast as they are, however the history falls into weeks."""
    days = [date(2026, 3, 2) + timedelta(d) for d in range(27)]
    h = spark.createDataFrame([header(i, d) for i, d in enumerate(days)], StructType.fromDDL(schemas.HEADER_LEDGER))
    ln = spark.createDataFrame([line(i, d, "P1", "4") for i, d in enumerate(days)],
                               StructType.fromDDL(schemas.LINE_LEDGER))
    for seen in (3, 10, 27):
        known = ln.where(ln.data < days[0] + timedelta(seen))
        assert [r.forecast_units for r in an.demand_forecast(known, h, horizon=7).collect()] == [Decimal(4)] * 7


def test_tax_differences_keep_eight_decimals(spark):
    day = date(2026, 3, 2)
    h = spark.createDataFrame([header(1, day)], StructType.fromDDL(schemas.HEADER_LEDGER)).withColumn(
        "estadual", F.lit("1.00").cast("decimal(15,2)")).withColumn("federal", F.lit("2.00").cast("decimal(15,2)"))
    ln = spark.createDataFrame([line(1, day, "P1", "1")], StructType.fromDDL(schemas.LINE_LEDGER))
    for column, value in (("vlricms", "0.03784225"), ("vlrpis", "0.00000001"), ("vlrcofins", "1.00000001")):
        ln = ln.withColumn(column, F.lit(value).cast(ln.schema[column].dataType))
    row = rp.tax_reconciliation(h, ln).first()
    assert (row.icms_diff, row.federal_diff) == (Decimal("0.96215775"), Decimal("0.99999998"))


def test_anomaly_scores_flag_the_odd_day(spark):
    start = date(2026, 3, 1)
    heads = []
    n = 1
    for k in range(20):
        d = start + timedelta(k)
        sales = 30 if k == 12 else 5
        for _ in range(sales):
            heads.append(header(n, d))
            n += 1
    h = spark.createDataFrame(heads, StructType.fromDDL(schemas.HEADER_LEDGER))
    scored = an.sales_anomaly_scores(h).collect()
    flagged = [r.day for r in scored if r.anomaly]
    assert flagged == [start + timedelta(12)]
    assert all(r.gaps == 0 for r in scored)
