"""Readers: declared schemas of the feeds, table readers and request decoding."""
