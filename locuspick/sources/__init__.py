"""Declared schemas, table readers, validated loads and file sinks."""
