"""Readers: domain tables, databases, object stores, APIs and topics."""
