"""Jobs over master data and envelope routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.operators import routing as rt
from razao.sources import tables
from razao.sources.tables import load_inputs

# Reference SQL (DuckDB, tables registered as views by name) for these jobs.

SELECTED_TENANTS_SQL = """
SELECT datname
FROM tenants
WHERE NOT datistemplate AND starts_with(datname, 'DB-SL-')
"""

SELECTED_PRODUCT_CATALOG_SQL = """
SELECT p.tenant, p.id, p.codproduto, p.descricao, p.unidade, p.compra, p.codgrupo
FROM produto p
WHERE p.tenant IN (SELECT datname FROM tenants
                   WHERE NOT datistemplate AND starts_with(datname, 'DB-SL-'))
"""

ELIGIBLE_TERMINALS_SQL = """
SELECT c.tenant, e.id, e.cnpj, c.caixa, c.serial
FROM configcaixa c
JOIN empresa e ON e.tenant = c.tenant AND e.id = c.idempresa
WHERE c.equipamento = 3
  AND c.tenant IN (SELECT datname FROM tenants
                   WHERE NOT datistemplate AND starts_with(datname, 'DB-SL-'))
"""

_ROUTES_CTE = """
WITH routes AS (
  SELECT DISTINCT d.remote_id, e.tenant, e.id AS idempresa
  FROM configcaixa c
  JOIN empresa e ON e.tenant = c.tenant AND e.id = c.idempresa
  JOIN company_directory d ON d.cnpj = e.cnpj
  WHERE c.equipamento = 3
    AND c.tenant IN (SELECT datname FROM tenants
                     WHERE NOT datistemplate AND starts_with(datname, 'DB-SL-'))
)
"""

ROUTED_ENVELOPES_SQL = _ROUTES_CTE + """
SELECT DISTINCT v.seq, r.tenant, r.idempresa, v.feed, v.envelope_id
FROM envelopes v JOIN routes r ON r.remote_id = v.remote_id
"""

UNROUTED_ENVELOPES_SQL = _ROUTES_CTE + """
SELECT v.remote_id, count(DISTINCT v.seq) AS envelopes,
       CASE WHEN v.remote_id IN (SELECT remote_id FROM company_directory)
            THEN 'not_eligible' ELSE 'unknown_remote' END AS reason
FROM envelopes v
WHERE v.remote_id NOT IN (SELECT remote_id FROM routes)
GROUP BY v.remote_id
"""

SHARED_CNPJ_SQL = """
SELECT cnpj, count(DISTINCT tenant) AS tenants, count(DISTINCT (tenant, id)) AS companies
FROM empresa
WHERE cnpj IS NOT NULL
  AND tenant IN (SELECT datname FROM tenants
                 WHERE NOT datistemplate AND starts_with(datname, 'DB-SL-'))
GROUP BY cnpj
HAVING count(DISTINCT tenant) >= 2
"""

REDELIVERY_STATS_SQL = """
SELECT feed, remote_id, count(*) AS rows, count(DISTINCT seq) AS deliveries,
       count(DISTINCT envelope_id) AS envelopes,
       count(DISTINCT envelope_id) FILTER (WHERE envelope_id IN (
           SELECT envelope_id FROM envelopes e2
           WHERE e2.feed = e.feed AND e2.remote_id = e.remote_id
           GROUP BY envelope_id HAVING count(DISTINCT seq) > 1)) AS redelivered,
       count(*) - count(DISTINCT seq) AS landed_twice
FROM envelopes e
GROUP BY feed, remote_id
"""


def select_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant databases whose receipts are synchronised."""
    return tables.select_tenants(tables.read_table(spark, data_dir, "tenants"))


def scan_master_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog of every selected tenant, tagged by tenant."""
    return tables.scan_master_tables(tables.read_table(spark, data_dir, "tenants"),
                                     tables.read_table(spark, data_dir, "produto"))


def eligible_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """NFC-e terminals of selected tenants with their company's tax id."""
    i = load_inputs(spark, data_dir)
    return rt.eligible_terminals(i.tenants, i.empresa, i.configcaixa)


def route_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed envelope with the local companies it belongs to."""
    i = load_inputs(spark, data_dir)
    routes = rt.company_routes(i.tenants, i.empresa, i.configcaixa, i.company_directory)
    return rt.routed_envelope_keys(i.envelopes, routes)


def unrouted_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes that belong to no eligible company, by feed company and cause."""
    i = load_inputs(spark, data_dir)
    routes = rt.company_routes(i.tenants, i.empresa, i.configcaixa, i.company_directory)
    return rt.unrouted_envelopes(i.envelopes, routes, i.company_directory)


def shared_cnpj_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax ids registered in two or more selected tenants."""
    return rt.shared_cnpj_tenants(tables.read_table(spark, data_dir, "tenants"),
                                  tables.read_table(spark, data_dir, "empresa"))


def redelivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries and repeated landings per feed and feed company.

    Counted in two steps so a busy feed company is spread by envelope id
    first: per envelope id its rows and distinct ``seq``, then per company.
    Each ``seq`` belongs to one envelope id, so summing per-id distinct counts
    gives the company's distinct deliveries.
    """
    env = tables.read_table(spark, data_dir, "envelopes").select(
        "feed", "remote_id", "envelope_id", "seq")
    per_id = env.groupBy("feed", "remote_id", "envelope_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("seqs"))
    return (per_id.groupBy("feed", "remote_id")
            .agg(F.sum("rows").alias("rows"), F.sum("seqs").alias("deliveries"),
                 F.count(F.lit(1)).alias("envelopes"),
                 F.count_if(F.col("seqs") > 1).alias("redelivered"))
            .withColumn("landed_twice", F.col("rows") - F.col("deliveries"))
            .select("feed", "remote_id", "rows", "deliveries", "envelopes", "redelivered",
                    "landed_twice"))
