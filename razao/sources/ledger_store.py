"""Writers and readers of the four ledger tables, the quarantine and the outbox.

The ledger is written with the back office's column names, one Parquet
dataset per table, partitioned by ``tenant`` so a tenant can be rewritten or
read alone. Writes use dynamic partition overwrite: rewriting some tenants
leaves the other tenants' files untouched.

``venda`` carries the sale id as ``id``; the other three tables carry it as
``idvenda``, as in the back office's tables.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from razao import schemas
from razao.functions import fiscal
from razao.functions.frames import conform, empty_frame
from razao.schemas import SALE_KEY

LEDGER_TABLES = ("venda", "vendamov", "vendarec", "vendaxml")
CODEC = "zstd"      # payloads are base64 text, which Spark's default codec hardly compresses
PAYLOAD_GROUP = 8 << 20     # bytes of archived payloads that one task parses in some seconds; Parquet splits at row groups


@dataclass
class Ledger:
    """The four ledger tables keyed by sale key (tenant, company, number, series, ccf)."""

    headers: DataFrame
    lines: DataFrame
    payments: DataFrame
    archive: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"venda": self.headers, "vendamov": self.lines,
                "vendarec": self.payments, "vendaxml": self.archive}


def _zero(t: str):
    return F.lit(0).cast(t)


def _null(t: str):
    return F.lit(None).cast(t)


def venda_rows(headers: DataFrame) -> DataFrame:
    """Header ledger in the back office's 27 columns, plus ``id`` and ``tenant``."""
    return headers.select(
        fiscal.sale_id(*SALE_KEY).alias("id"),
        "idempresa", "data", "documento", "caixa",
        _zero("int").alias("idusuarioope"), _null("int").alias("idusuariores"),
        _null("int").alias("idusuarioven"), F.lit(2).alias("tipomovimento"),
        "cfop", "cancelado", "canrejeicao", "valor", "estadual", "federal",
        _zero("decimal(15,2)").alias("ipi"), "desconto", _zero("decimal(15,2)").alias("acrescimo"),
        "subtotal", _zero("decimal(15,2)").alias("comissao"), "basecalcicms",
        _zero("decimal(15,2)").alias("icmssubst"), _zero("int").alias("pedido"),
        F.lit(fiscal.NFCE_MODEL).alias("tipodoc"), "numccf",
        _null("string").alias("cpfcnpjavulso"), _null("string").alias("nomecliavulso"),
        _null("bigint").alias("idcliente"), "tenant")


def vendamov_rows(lines: DataFrame) -> DataFrame:
    """Line ledger in the back office's 32 columns, plus ``tenant``."""
    return lines.select(
        fiscal.sale_id(*SALE_KEY).alias("idvenda"), "data", "hora", "codproduto", "descricao",
        "unidade", _zero("decimal(15,4)").alias("antes"), "qtd",
        _zero("decimal(15,4)").alias("depois"), "compra", "venda",
        _zero("decimal(15,2)").alias("comissao"), "cancelado",
        _zero("decimal(15,2)").alias("desconto"), "item", "subtotal", "idgrupo", "cfop",
        "sticms", "stpiscofins", F.lit("0").alias("stipi"), "aliicms", "alipis", "alicofins",
        _zero("decimal(7,4)").alias("aliipi"), "vlricms", _zero("decimal(26,8)").alias("vlripi"),
        "vlrpis", "vlrcofins", "ncm", "cest", _null("int").alias("idusuacan"), "tenant")


def vendarec_rows(payments: DataFrame) -> DataFrame:
    """Payment ledger in the back office's 14 columns, plus ``tenant``."""
    return payments.select(
        fiscal.sale_id(*SALE_KEY).alias("idvenda"), "idfinalizadora", "descricaofin", "data",
        "hora", "valor", "troco", "tef", "nsu", "rede", "msg", "nrparcelas", "origem", "ntef",
        "tenant")


def vendaxml_rows(archive: DataFrame) -> DataFrame:
    """Archive in the back office's 6 columns, plus ``tenant``."""
    return archive.select(
        fiscal.sale_id(*SALE_KEY).alias("idvenda"), "datanf", "chave", "status", "motivo",
        "nfxml", "tenant")


def ledger_rows(ledger: Ledger) -> dict[str, DataFrame]:
    """The four tables in the back office's columns."""
    return {"venda": venda_rows(ledger.headers), "vendamov": vendamov_rows(ledger.lines),
            "vendarec": vendarec_rows(ledger.payments), "vendaxml": vendaxml_rows(ledger.archive)}


def write_ledger(ledger: Ledger, path: str) -> None:
    """Write the four tables under ``path/<table>``, partitioned by tenant."""
    write_ledger_tables(ledger_rows(ledger), path)


def write_ledger_tables(tables: dict[str, DataFrame], path: str) -> None:
    """Write tables that are in the back office's columns already.

    Dynamic partition overwrite replaces only the tenants present in
    ``tables``. Rows are sorted by tenant within each task so a task writes
    its tenants one after another; folded with ``cluster=True`` each task
    holds a contiguous run of tenants, which keeps the file count near the
    task count.
    """
    for name, df in tables.items():
        writer = (df.sortWithinPartitions("tenant").write
                  .mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC))
        if name == "vendaxml":
            writer = writer.option("parquet.block.size", PAYLOAD_GROUP)
        writer.partitionBy("tenant").parquet(os.path.join(path, name))


@contextmanager
def small_payload_tasks(spark: SparkSession) -> Iterator[None]:
    """Spread archived payloads over many tasks, since parsing takes far longer than reading.

    It applies to reads that are carried out inside.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, PAYLOAD_GROUP)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored_schemas(spark: SparkSession) -> dict[str, StructType]:
    """Schemas of the four tables as written, derived from the row shapers."""
    empty = {
        "venda": venda_rows(empty_frame(spark, schemas.HEADER_LEDGER)),
        "vendamov": vendamov_rows(empty_frame(spark, schemas.LINE_LEDGER)),
        "vendarec": vendarec_rows(empty_frame(spark, schemas.PAYMENT_LEDGER)),
        "vendaxml": vendaxml_rows(empty_frame(spark, schemas.ARCHIVE_LEDGER)),
    }
    return {name: df.schema for name, df in empty.items()}


def read_ledger_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The four written tables as stored (back-office columns plus ``tenant``)."""
    return {name: spark.read.schema(schema).parquet(os.path.join(path, name))
            for name, schema in stored_schemas(spark).items()}


def with_sale_key(rows: DataFrame, venda: DataFrame) -> DataFrame:
    """Stored lines, payments or archive rows with the key of their sale, found through ``idvenda``."""
    keys = venda.select("tenant", F.col("id").alias("idvenda"), *[c for c in SALE_KEY if c != "tenant"])
    return rows.join(keys, ["tenant", "idvenda"], "inner")


def read_ledger(spark: SparkSession, path: str) -> Ledger:
    """Read a written ledger back into sale-key form.

    Lines, payments and archive rows find their sale key through ``idvenda``
    (``venda.id``); the join is on a high-cardinality id within a tenant.
    """
    t = read_ledger_tables(spark, path)
    venda = t["venda"]
    headers = conform(venda, schemas.HEADER_LEDGER)
    lines = conform(with_sale_key(t["vendamov"], venda), schemas.LINE_LEDGER)
    payments = conform(with_sale_key(t["vendarec"], venda), schemas.PAYMENT_LEDGER)
    archive = conform(with_sale_key(t["vendaxml"], venda), schemas.ARCHIVE_LEDGER)
    return Ledger(headers, lines, payments, archive)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has written itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table, read back.

    Reading back with the frame's own schema works for empty outputs too.
    """
    writer = df.write.mode("overwrite").option("compression", CODEC)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
