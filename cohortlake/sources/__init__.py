"""Readers and writers: landed files, processed tables, CSV export, warehouse."""
