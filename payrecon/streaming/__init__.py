"""Structured Streaming versions of the main reports and of the ledger build.

Each stream reads its input with a declared schema and keeps its progress in a
checkpoint folder, so a restart resumes where it stopped. Aggregating streams
keep exact per-key partial totals as state (no watermark: a posting of any month
may arrive at any time and is never dropped) and emit updated keys each
micro-batch into a folder per batch id, which makes a replayed batch overwrite
its own output instead of adding to it.
"""
