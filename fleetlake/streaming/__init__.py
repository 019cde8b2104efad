"""Structured Streaming: message decoding and stateful fuel detection."""
