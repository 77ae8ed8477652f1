"""Route landed envelopes to the local companies that own them.

A company ``(tenant, id)`` is eligible when its tenant is selected and it has
an NFC-e terminal (``equipamento = 3``). It resolves to the feed's company id
``remote_id`` through the directory, matching its CNPJ exactly as text. Each
envelope goes to every eligible company resolving to its ``remote_id`` --
once per company, however many terminals that company has.

The route table is master data (one row per eligible company), so it is
broadcast after a size check and the envelope table is routed without a
shuffle; a popular retailer's envelopes then need no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.frames import checked_broadcast
from razao.sources.tables import select_tenants

NFCE_TERMINAL = 3


def eligible_terminals(tenants: DataFrame, empresa: DataFrame,
                       configcaixa: DataFrame) -> DataFrame:
    """NFC-e terminals of selected tenants with their company's tax id.

    One row per pair of a type-3 terminal and a company row of the same tenant
    with ``id = idempresa``; a null ``equipamento`` is not 3, terminals of
    missing companies drop out, and repeated input rows repeat in the output.
    """
    selected = checked_broadcast(select_tenants(tenants).withColumnRenamed("datname", "tenant"))
    terminals = (configcaixa
                 .where(F.col("equipamento") == NFCE_TERMINAL)
                 .join(selected, "tenant", "left_semi")
                 .select("tenant", F.col("idempresa").alias("id"), "caixa", "serial"))
    return (terminals
            .join(empresa.select("tenant", "id", "cnpj"), ["tenant", "id"], "inner")
            .select("tenant", "id", "cnpj", "caixa", "serial"))


def eligible_companies(tenants: DataFrame, empresa: DataFrame,
                       configcaixa: DataFrame) -> DataFrame:
    """Distinct eligible companies ``(tenant, idempresa, cnpj)``."""
    return (eligible_terminals(tenants, empresa, configcaixa)
            .select("tenant", F.col("id").alias("idempresa"), "cnpj")
            .distinct())


def company_routes(tenants: DataFrame, empresa: DataFrame, configcaixa: DataFrame,
                   directory: DataFrame) -> DataFrame:
    """``(remote_id, tenant, idempresa)`` for every eligible company the directory resolves."""
    companies = eligible_companies(tenants, empresa, configcaixa)
    return (companies
            .join(directory.select("cnpj", "remote_id"), "cnpj", "inner")
            .select("remote_id", "tenant", "idempresa")
            .distinct())


def route_envelopes(envelopes: DataFrame, routes: DataFrame,
                    keep: list[str] | None = None) -> DataFrame:
    """Give each envelope row its owning companies (``tenant``, ``idempresa``).

    Keeps the columns in ``keep`` (all envelope columns by default). Rows are
    not deduplicated here; callers that need one row per
    ``(seq, tenant, idempresa)`` dedupe on their own narrow projection.
    """
    cols = keep if keep is not None else envelopes.columns
    small = checked_broadcast(routes)
    return (envelopes.select(*cols)
            .join(small, "remote_id", "inner"))


def routed_envelope_keys(envelopes: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per distinct ``(seq, tenant, idempresa)``, with feed and envelope id."""
    return (route_envelopes(envelopes, routes, ["seq", "remote_id", "feed", "envelope_id"])
            .select("seq", "tenant", "idempresa", "feed", "envelope_id")
            .dropDuplicates(["seq", "tenant", "idempresa"]))


def unrouted_envelopes(envelopes: DataFrame, routes: DataFrame,
                       directory: DataFrame) -> DataFrame:
    """Count envelopes routed nowhere, per feed company, with the cause.

    ``unknown_remote`` when the directory has no such ``remote_id``, else
    ``not_eligible`` (no eligible company resolves to it).
    """
    known = checked_broadcast(directory.select("remote_id").distinct())
    lost = (envelopes.select("seq", "remote_id")
            .join(checked_broadcast(routes.select("remote_id").distinct()), "remote_id",
                  "left_anti"))
    counts = lost.groupBy("remote_id").agg(F.count_distinct("seq").alias("envelopes"))
    return (counts
            .join(known.withColumn("known", F.lit(True)), "remote_id", "left")
            .select("remote_id", "envelopes",
                    F.when(F.col("known"), "not_eligible").otherwise("unknown_remote")
                    .alias("reason")))


def union_feeds(authorized: DataFrame, treated: DataFrame) -> DataFrame:
    """Bag union of the two feeds' deliveries, each row tagged with its feed.

    Both feeds are handled identically downstream; the tag lets
    acknowledgements go back to the feed the envelope came from.
    """
    return (authorized.withColumn("feed", F.lit("authorized"))
            .unionByName(treated.withColumn("feed", F.lit("treated"))))


def shared_cnpj_tenants(tenants: DataFrame, empresa: DataFrame) -> DataFrame:
    """CNPJs held by companies of two or more selected tenants (stored twice)."""
    selected = checked_broadcast(select_tenants(tenants).withColumnRenamed("datname", "tenant"))
    rows = (empresa.where(F.col("cnpj").isNotNull())
            .join(selected, "tenant", "left_semi")
            .select("cnpj", "tenant", "id"))
    return (rows.groupBy("cnpj")
            .agg(F.count_distinct("tenant").alias("tenants"),
                 F.count_distinct("tenant", "id").alias("companies"))
            .where(F.col("tenants") >= 2))
