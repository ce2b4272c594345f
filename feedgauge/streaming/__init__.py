"""Structured Streaming jobs that incrementally process a landing directory.

Each ``run_...`` function processes the data that arrived since its last run and then stops. Progress
is tracked in its ``checkpoint`` directory, from which it resumes after a failure. Posts can arrive
months late, so no job uses a watermark or drops late rows. All state is persisted in the output
tables, so no job uses the streaming state store.
"""
