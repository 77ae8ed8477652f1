"""Readers for the master tables, the envelope table and the acknowledgement log.

Every table is read with a declared schema, never an inferred one. A data
folder holds one Parquet dataset per table, named ``<table>.parquet``; master
tables may also be partitioned by ``tenant`` so that reading a single tenant
prunes the others.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao import schemas
from razao.functions.frames import checked_broadcast, empty_frame

# Live tenant databases are named with this exact, case-sensitive prefix.
TENANT_PREFIX = "DB-SL-"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    ddl = schemas.INPUT_TABLES[name]
    return spark.read.schema(ddl).parquet(os.path.join(data_dir, f"{name}.parquet"))


@dataclass
class Inputs:
    """The tables one synchronisation run reads."""

    tenants: DataFrame
    empresa: DataFrame
    configcaixa: DataFrame
    company_directory: DataFrame
    produto: DataFrame
    produtoimp: DataFrame
    envelopes: DataFrame
    ack_log: DataFrame

    def with_envelopes(self, envelopes: DataFrame) -> "Inputs":
        return Inputs(self.tenants, self.empresa, self.configcaixa, self.company_directory,
                      self.produto, self.produtoimp, envelopes, self.ack_log)


MASTER_TABLES = ["tenants", "empresa", "configcaixa", "company_directory", "produto",
                 "produtoimp", "ack_log"]


def load_masters(spark: SparkSession, data_dir: str, envelopes: DataFrame | None = None) -> Inputs:
    """The master tables of a data folder (re-read on every call) with given envelopes, or none."""
    if envelopes is None:
        envelopes = empty_frame(spark, schemas.INPUT_TABLES["envelopes"])
    tables = {name: read_table(spark, data_dir, name) for name in MASTER_TABLES}
    return Inputs(envelopes=envelopes, **tables)


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """All eight tables of a data folder, with declared schemas."""
    tables = {name: read_table(spark, data_dir, name) for name in schemas.INPUT_TABLES}
    return Inputs(**tables)


def select_tenants(tenants: DataFrame, prefix: str = TENANT_PREFIX) -> DataFrame:
    """Tenant databases whose receipts are synchronised.

    Not a template, and the name begins with ``prefix`` literally: matching is
    case-sensitive, ``_`` and ``%`` are ordinary characters, nothing is trimmed.
    """
    return (tenants
            .where(~F.col("datistemplate") & F.col("datname").startswith(prefix))
            .select("datname"))


def scan_master_tables(tenants: DataFrame, table: DataFrame) -> DataFrame:
    """Rows of a master table whose tenant is selected, every column unchanged.

    The selected-tenant list has one row per database; once its size is
    checked it is broadcast, so the master table is scanned without a shuffle.
    """
    selected = checked_broadcast(select_tenants(tenants).withColumnRenamed("datname", "tenant"))
    return table.join(selected, "tenant", "left_semi")
