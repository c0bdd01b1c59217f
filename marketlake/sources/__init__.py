"""Readers for stored tables and decoders for landed raw feeds."""
