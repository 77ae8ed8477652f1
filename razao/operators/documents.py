"""Decode, parse and classify receipt documents, and find document-level faults.

All of it is narrow (no shuffle): each envelope row is decoded from strict
base64, checked for UTF-8, parsed once with ``from_xml`` against the declared
document schema, and classified by its root element.

Catalyst pushes filters through projections by substituting expressions, which
would copy ``from_xml`` into every filter that reads the parsed tree. Wrapping
the decoded text and the parsed tree in ``explode(array(...))`` makes each a
generator output, which the optimizer never inlines, so every document is
decoded once and parsed once whatever the consumers do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao import schemas
from razao.functions.values import (
    is_dot_decimal,
    is_standard_base64,
    is_int,
    is_local_datetime,
    is_unsigned_int,
)

# Everything allowed before the root element: a byte-order mark, white space,
# the XML declaration and other processing instructions, comments, a DOCTYPE.
# Possessive quantifiers (*+, ++) keep the patterns linear: white space runs
# are never re-partitioned on backtracking.
_PROLOG = (r"^\x{FEFF}?(?:\s++|<\?[\s\S]*?\?>|<!--[\s\S]*?-->"
           r"|<!DOCTYPE[^>\[]*+(?:\[[\s\S]*?\])?\s*+>)*+")
# Local name of the document element; any namespace prefix is dropped.
ROOT_NAME = _PROLOG + r"<(?:[\p{L}_][\p{L}\p{M}\p{N}_.\-]*+:)?([\p{L}_][\p{L}\p{M}\p{N}_.\-]*+)"
# What may follow the root's end tag: white space, comments, processing instructions.
_TRAILER = r"(?:\s++|<!--[\s\S]*?-->|<\?[\s\S]*?\?>)*+\z"
# Local name in the last closing tag, from after its "</", when only a trailer follows the tag.
LAST_CLOSING_NAME = r"^(?:[\p{L}_][\p{L}\p{M}\p{N}_.\-]*+:)?([\p{L}_][\p{L}\p{M}\p{N}_.\-]*+)\s*+>" + _TRAILER
SELF_CLOSED_END = r"/>" + _TRAILER
# Text that is not markup, however many tags it quotes. Of a CDATA section, the start is kept as a trace.
_ASIDES = r"(<!\[)CDATA\[[\s\S]*?\]\]>|<!--[\s\S]*?-->|<\?[\s\S]*?\?>"
# What surrounds an element's name in each of its tags; attribute values may hold ">".
_TO_TAG_END = r"""(?:[^>"']|"[^"]*"|'[^']*')*+>"""
_TAG_START, _TAG_END = r"</?(?:[^\s:<>/]++:)?\Q", r"\E(?=[\s/>])" + _TO_TAG_END
# A document element that isn't closed by its own opening tag.
ROOT_WITH_CONTENT = _PROLOG + "<" + _TO_TAG_END + "(?<!/>)"

# Root element of an event on an earlier receipt, and the event type that cancels one.
EVENT_ROOT, CANCELLATION = "procEventoNFe", "110111"

SALE_KINDS = ("sale_wrapped", "sale_bare")
FACT_COLUMNS = ["kind", "inf", "prot", "inut", "doc_reason"]


def _barrier(expr: Column, name: str) -> Column:
    """Compute ``expr`` once per row: generator outputs are never inlined."""
    return F.explode(F.array(expr)).alias(name)


def decode_payloads(envelopes: DataFrame, payload: str = "nfce") -> DataFrame:
    """Add ``xml``: the payload decoded as strict standard base64, read as UTF-8.

    Standard base64 only (``A-Z a-z 0-9 + /``, ``=`` padding, length a
    multiple of 4, no white space); ``try_to_binary`` alone would accept
    missing padding and line breaks. ``xml`` is null for a null payload, for
    anything else that is not such base64, and for bytes that are not valid
    UTF-8. Nothing throws, so one bad payload never affects another row.
    """
    decoded = envelopes.select("*", _barrier(F.try_to_binary(F.col(payload), F.lit("base64")), "_bytes"))
    text = F.try_validate_utf8(F.col("_bytes").cast("string"))
    return decoded.select("*", _barrier(F.when(is_standard_base64(payload, "_bytes"), text), "xml")).drop("_bytes")


def parse_documents(decoded: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed tree), ``root`` and ``malformed`` for rows with ``xml``.

    ``malformed`` is true when the text is not one well-formed document:
    the parser flags it, no root element starts after the prolog, the root
    ends before its last tag, or something other than white space, comments or
    processing instructions follows that. ``root`` is the root's local name
    (namespace prefix dropped, case kept), null when malformed.
    """
    decoded = decoded.select("*", _barrier(F.when(
        F.col("xml").contains("<!") | (F.locate("<?", "xml", 2) > 0), F.regexp_replace("xml", _ASIDES, "$1")
    ).otherwise(F.col("xml")), "_markup"))
    x = F.col("_markup")
    tags = F.struct(F.regexp_extract(x, ROOT_NAME, 1).alias("open"),
                    F.regexp_extract(F.substring_index(x, "</", -1), LAST_CLOSING_NAME, 1).alias("close"),
                    (~x.contains("</") & (F.regexp_count(x, F.lit("<[^!?]")) == 1)
                     & x.rlike(SELF_CLOSED_END)).alias("self_closed"))
    parsed = decoded.select(
        "*", _barrier(F.from_xml("xml", schemas.DOCUMENT, schemas.XML_OPTIONS), "doc"),
        _barrier(tags, "_tags"))
    t = F.col("_tags")
    opened = t["open"] != F.lit("")
    root_tags = F.regexp_extract_all(x, F.concat(F.lit(_TAG_START), t["open"], F.lit(_TAG_END)), F.lit(0))
    # Listing the root's tags is slow, and needed only where elements inside may have its name.
    closed = ((opened & (t["close"] == t["open"]) & (_root_tags_occur_once(x, t["open"]) | (_depth_after(root_tags) == 0)))
              | (opened & t["self_closed"]))
    malformed = F.col("doc._corrupt_record").isNotNull() | ~opened | ~closed
    return (parsed
            .withColumn("malformed", F.when(F.col("xml").isNotNull(), malformed))
            .withColumn("root", F.when(F.col("xml").isNotNull() & ~F.col("malformed"), t["open"]))
            .drop("_tags", "_markup"))


def _root_tags_occur_once(text: Column, name: Column) -> Column:
    """Whether the root has a start tag and, of all tags of its name, ``text`` holds only that and one end tag.

    False also where names merely begin alike or have prefixes.
    """
    def at_most_once(start: str) -> Column:
        return F.call_function("substring_index", text, F.concat(F.lit(start), name), F.lit(2)) == text

    return (~text.contains(F.concat(F.lit(":"), name)) & at_most_once("<") & at_most_once("</")
            & text.rlike(ROOT_WITH_CONTENT))


def _depth_after(tags: Column) -> Column:
    """How many elements are open after the last of ``tags``; -1 if none was open before one of the others."""
    def step(tag: Column) -> Column:
        return F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)

    return F.aggregate(tags, F.lit(None).cast("int"), lambda depth, tag: F.when(
        depth.isNull(), step(tag)).when(depth > 0, depth + step(tag)).otherwise(-1))


def classify_documents(parsed: DataFrame) -> DataFrame:
    """Add ``kind`` and unwrap both sale forms to one shape.

    ``kind``: ``sale_wrapped`` (root ``nfeProc`` with an ``NFe`` child),
    ``sale_bare`` (root ``NFe``), ``void`` (root ``ProcInutNFe``), ``unknown``
    otherwise, null when the text is missing or malformed. Adds ``inf`` (the
    sale's ``infNFe``), ``prot`` (the wrapped sale's ``protNFe/infProt``) and
    ``inut`` (the void's ``retInutNFe/infInut``).
    """
    root = F.col("root")
    doc = F.col("doc")
    kind = (F.when(root.isNull(), F.lit(None).cast("string"))
            .when((root == "nfeProc") & doc["NFe"].isNotNull(), "sale_wrapped")
            .when(root == "NFe", "sale_bare")
            .when(root == "ProcInutNFe", "void")
            .otherwise("unknown"))
    k = F.col("kind")
    return (parsed
            .withColumn("kind", kind)
            .withColumn("inf", F.when(k == "sale_wrapped", doc["NFe"]["infNFe"])
                        .when(k == "sale_bare", doc["infNFe"]))
            .withColumn("prot", F.when(k == "sale_wrapped", doc["protNFe"]["infProt"]))
            .withColumn("inut", F.when(k == "void", doc["retInutNFe"]["infInut"])))


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def _sale_missing_field() -> Column:
    inf = F.col("inf")
    det = inf["det"]
    pag = inf["pag"]
    return (inf.isNull() | inf["_Id"].isNull() | inf["ide"].isNull()
            | det.isNull() | (F.size(det) == 0)
            | _any(det, lambda d: d["prod"].isNull())
            | inf["total"]["ICMSTot"].isNull()
            | pag.isNull() | (F.size(pag) == 0)
            | _any(pag, lambda p: p["detPag"].isNull() | (F.size(p["detPag"]) == 0)))


_TOTALS = ["vNF", "vICMS", "vPIS", "vCOFINS", "vDesc", "vProd", "vBC"]


def _sale_bad_value() -> Column:
    inf = F.col("inf")
    ide = inf["ide"]
    det = inf["det"]
    tot = inf["total"]["ICMSTot"]
    bad_item = _any(det, lambda d: ~(is_dot_decimal(d["prod"]["qCom"], 15, 4)
                                     & is_dot_decimal(d["prod"]["vUnCom"], 21, 10)
                                     & is_dot_decimal(d["prod"]["vProd"], 15, 2)))
    bad_item_number = (F.size(det) >= 2) & _any(det, lambda d: ~is_int(d["_nItem"]))
    tenders = F.flatten(F.transform(inf["pag"], lambda p: p["detPag"]))
    bad_payment = _any(tenders, lambda t: ~is_dot_decimal(t["vPag"], 15, 2))
    bad_total = F.lit(False)
    for name in _TOTALS:
        v = tot[name]
        bad_total = bad_total | (v.isNotNull() & ~is_dot_decimal(v, 15, 2))
    return (~is_unsigned_int(ide["nNF"]) | ~is_unsigned_int(ide["serie"])
            | ~is_local_datetime(ide["dhEmi"])
            | bad_item | bad_item_number | bad_payment | bad_total)


def _void_bad_value() -> Column:
    inut = F.col("inut")
    return (~is_unsigned_int(inut["nNFIni"]) | ~is_unsigned_int(inut["serie"])
            | ~is_local_datetime(inut["dhRecbto"]))


def document_faults(classified: DataFrame) -> DataFrame:
    """Add ``doc_reason``: the first document-level gate reason, else null.

    The catalog-dependent reason, ``ambiguous_product``, is added per tenant
    by :func:`razao.operators.gate.gate_documents`.
    """
    k = F.col("kind")
    is_sale = k.isin(*SALE_KINDS)
    reason = (F.when(F.col("xml").isNull(), "bad_payload")
              .when(F.col("malformed"), "malformed_xml")
              .when(k == "unknown", "unknown_root")
              .when(is_sale & _sale_missing_field(), "missing_field")
              .when((k == "void") & F.col("inut").isNull(), "missing_field")
              .when(is_sale & _sale_bad_value(), "bad_value")
              .when((k == "void") & _void_bad_value(), "bad_value"))
    return classified.withColumn("doc_reason", reason)


def read_documents(envelopes: DataFrame) -> DataFrame:
    """Envelope rows with their parsed, classified documents and document-level faults.

    Keeps every envelope column plus ``kind``, ``inf``, ``prot``, ``inut`` and
    ``doc_reason``; the decoded text and raw tree are dropped so that later
    stages carry only what the ledger reads. The document columns are
    produced through one more generator barrier, so the dozens of checks and
    filters downstream read computed values instead of re-deriving them.
    Rows are not deduplicated: envelope rows equal in ``seq`` are identical,
    so they give identical results and consumers dedupe late, on narrow
    columns.
    """
    docs = document_faults(classify_documents(parse_documents(decode_payloads(envelopes))))
    facts = F.struct(*[F.col(c) for c in FACT_COLUMNS])
    keep = [c for c in envelopes.columns if c not in FACT_COLUMNS]
    return (docs.select(*keep, _barrier(facts, "_facts"))
            .select(*keep, *[F.col("_facts")[c].alias(c) for c in FACT_COLUMNS]))


def cancellation_events(routed: DataFrame) -> DataFrame:
    """Receipts that routed events cancel: ``tenant, idempresa, chave, feed, envelope_id, polled_at``.

    Only documents that mention the event's root element are parsed.
    """
    decoded = decode_payloads(routed).where(F.col("xml").contains(EVENT_ROOT))
    kept = ["tenant", "idempresa", "feed", "envelope_id", "polled_at"]
    return (parse_documents(decoded).where(F.col("root") == EVENT_ROOT)
            .select(*kept, F.explode("doc.evento").alias("evento"))
            .select(*kept, F.explode("evento.infEvento").alias("event"))
            .where((F.col("event.tpEvento") == CANCELLATION) & (F.col("event.chNFe") != ""))
            .select("tenant", "idempresa", F.col("event.chNFe").alias("chave"), "feed", "envelope_id",
                    "polled_at"))
