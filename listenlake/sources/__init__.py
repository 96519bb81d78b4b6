"""Readers and writers: files, warehouses, restartable tables and scratch space."""
