"""Declared-schema readers and the ledger, quarantine and outbox writers."""
