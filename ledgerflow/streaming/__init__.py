"""Structured Streaming jobs: continuous upserts of change rows and a parking refresh per micro-batch."""

from ledgerflow.streaming.upserts import current_table, start_parking_stream, start_upsert_stream

__all__ = ["current_table", "start_parking_stream", "start_upsert_stream"]
