"""razao: a Spark-native receipt-to-ledger engine.

Turns Brazilian electronic consumer receipts (NFC-e XML, delivered base64 in
feed envelopes) into a multi-tenant sales ledger of four tables -- sale
headers (``venda``), sale lines (``vendamov``), payments (``vendarec``) and the
document archive (``vendaxml``) -- in batch or as a stream.

Layout:

* ``razao.sources``   -- declared-schema readers for master tables, envelopes,
  landed feed responses, and the ledger/quarantine/outbox writers.
* ``razao.functions`` -- column expressions (number padding, strict decimals,
  local wall-clock times, access-key check digits, tender classes).
* ``razao.operators`` -- DataFrame -> DataFrame operators: decoding, parsing,
  routing, gating, event building and the keyed merges.
* ``razao.plans``     -- whole jobs and reports taking ``(spark, data_dir)``.
* ``razao.streaming`` -- Structured Streaming jobs over landing envelopes.
"""

__version__ = "0.1.0"
