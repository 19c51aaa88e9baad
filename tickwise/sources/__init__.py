"""Readers with declared schemas, trade-frame decoding, tick defaults and sinks."""
