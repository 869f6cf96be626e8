"""Streaming ingestion of landed files into the warehouse.

Corrections may arrive months late, so there are no watermarks and state is stored in the tables. Every
micro-batch is merged by key and arrival order. Replaying a batch after a restart is therefore
idempotent, and results don't depend on batch boundaries. Raw files are checked against a
ledger, so a file that is overwritten in place is ingested again.
"""
