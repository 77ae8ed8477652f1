"""Tenant databases over JDBC: read master tables, export ledger staging tables.

Every tenant keeps its back-office tables in its own relational database.
Master tables can be read from each selected tenant's database, tagged with
the tenant and combined into one table; a tenant's ledger rows are exported
to staging tables of that tenant's database, from which the back office
upserts. Writes are partitioned (a bounded number of connections per table)
and batched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.sources.tables import select_tenants


def read_master_table_jdbc(spark: SparkSession, tenants: DataFrame, table: str,
                           url_for_tenant: Callable[[str], str],
                           properties: dict[str, str]) -> DataFrame:
    """One master table (``empresa``, ``configcaixa``, ``produto``, ...) of every selected tenant.

    The selected-tenant list has one row per database, so its names are
    brought to the driver to open one JDBC read per tenant; each read is
    tagged with its tenant and the reads are combined by name. Filters and
    column selections on the result are pushed into each database's query.
    """
    names = sorted(r["datname"] for r in select_tenants(tenants).collect())
    frames = [spark.read.jdbc(url_for_tenant(t), table, properties=properties)
              .withColumn("tenant", F.lit(t)) for t in names]
    if not frames:
        raise ValueError("no selected tenant databases")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_ledger_staging(tables: dict[str, DataFrame], tenants: Iterable[str],
                          url_for_tenant: Callable[[str], str], properties: dict[str, str],
                          prefix: str = "staging_", connections: int = 8,
                          batch_size: int = 10_000) -> None:
    """Write each tenant's rows of each ledger table to ``<prefix><table>`` in its database.

    ``tables`` maps table names (``venda``, ``vendamov``, ...) to the written
    ledger tables with their ``tenant`` column; ``tenants`` names the tenant
    databases to export, and ``url_for_tenant`` gives each one's JDBC URL.
    Staging tables are overwritten, so an export can be repeated.
    """
    for tenant in tenants:
        url = url_for_tenant(tenant)
        for name, df in tables.items():
            rows = df.where(F.col("tenant") == F.lit(tenant)).drop("tenant")
            (rows.repartition(connections).write
             .mode("overwrite")
             .option("batchsize", batch_size)
             .jdbc(url, f"{prefix}{name}", properties=properties))
