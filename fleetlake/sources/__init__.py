"""Readers: landed files, layer tables, the chunk topic and the relational store."""
