"""Fiscal codes: sale ids, tender classes and access-key checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from razao.functions.values import padded_number

# Ledger constants written by the reference back office.
CASH_CODE = "01"                      # tPag of a cash payment
CASH_FINALISER = (1, "Dinheiro")      # idfinalizadora, descricaofin for cash
CARD_FINALISER = (2, "POS")           # everything else: card terminal
CONTINGENCY_STATUS = "9"
CONTINGENCY_REASON = "Emissão em Contingência"
VOID_STATUS = "102"
VOID_REASON = "Inutilizacao de numero homologado"
VOID_CFOP = "5102"
NFCE_MODEL = "65"


def sale_id(*key_cols) -> Column:
    """Stable, opaque sale id of a sale key.

    A 128-bit prefix of SHA-256 over the JSON of the key: equal keys give
    equal ids in every run and batch split, and JSON keeps the parts apart
    whatever characters they hold.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in key_cols]
    return F.substring(F.sha2(F.to_json(F.array(*[c.cast("string") for c in cols])), 256), 1, 32)


def finaliser_id(tpag) -> Column:
    tpag = F.col(tpag) if isinstance(tpag, str) else tpag
    return F.when(tpag.eqNullSafe(F.lit(CASH_CODE)), F.lit(CASH_FINALISER[0])) \
        .otherwise(F.lit(CARD_FINALISER[0])).cast("int")


def finaliser_name(tpag) -> Column:
    tpag = F.col(tpag) if isinstance(tpag, str) else tpag
    return F.when(tpag.eqNullSafe(F.lit(CASH_CODE)), F.lit(CASH_FINALISER[1])) \
        .otherwise(F.lit(CARD_FINALISER[1]))


def access_key_from_id(id_col, trim: bool = False) -> Column:
    """Characters 4 to 47 (1-based) of an Id attribute: the Id without its 3-letter prefix."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    key = F.substring(c, 4, 44)
    return F.trim(key) if trim else key


def fixed_width_number(c, width: int) -> Column:
    """Integer value of a digit string written with exactly ``width`` digits.

    Null when the text is not an unsigned integer or its value needs more
    than ``width`` digits (unlike :func:`padded_number`, nothing is cut).
    """
    c = F.col(c) if isinstance(c, str) else c
    value = F.regexp_replace(c, r"^0+(?=[0-9])", "")
    return F.when(F.length(value) <= width, padded_number(c, width))


def mod11_check_digit(digits43) -> Column:
    """Mod-11 check digit of 43 digits, weights 2..9 repeating from the right.

    Remainder ``r`` of the weighted sum by 11 gives check 0 when ``r < 2``,
    else ``11 - r``. Built from array functions, so it stays JVM-side.
    """
    c = F.col(digits43) if isinstance(digits43, str) else digits43
    idx = F.sequence(F.lit(1), F.lit(43))
    weighted = F.transform(
        idx,
        lambda i: F.substring(c, i, 1).cast("int") * (((F.lit(43) - i) % 8) + 2))
    total = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)
    r = total % 11
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def access_key_checks(chave, serie, nnf) -> dict[str, Column]:
    """Form, check digit and field agreement of a 44-digit access key."""
    c = F.col(chave) if isinstance(chave, str) else chave
    serie = F.col(serie) if isinstance(serie, str) else serie
    nnf = F.col(nnf) if isinstance(nnf, str) else nnf
    well_formed = F.coalesce(c.rlike(r"^[0-9]{44}$"), F.lit(False))
    dv_ok = well_formed & (F.substring(c, 44, 1).cast("int")
                           == mod11_check_digit(F.substring(c, 1, 43)))
    fields_ok = (well_formed
                 & (F.substring(c, 21, 2) == F.lit(NFCE_MODEL))
                 & F.coalesce(F.substring(c, 23, 3) == fixed_width_number(serie, 3), F.lit(False))
                 & F.coalesce(F.substring(c, 26, 9) == fixed_width_number(nnf, 9), F.lit(False)))
    fields_ok = F.coalesce(fields_ok, F.lit(False))
    dv_ok = F.coalesce(dv_ok, F.lit(False))
    return {
        "well_formed": well_formed,
        "dv_ok": dv_ok,
        "fields_ok": fields_ok,
        "valid": well_formed & dv_ok & fields_ok,
    }
