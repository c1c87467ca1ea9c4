"""Streaming queries that keep warehouse tables up to date.

Each query upserts by key, so replaying a micro-batch after a restart is idempotent. No watermark is set by
default, so late data always updates the table regardless of its delay.
"""
