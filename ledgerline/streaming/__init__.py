"""Structured Streaming jobs over landed load batches (see :mod:`ledgerline.streaming.loads`)."""

__all__ = []
