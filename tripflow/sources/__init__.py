"""Readers and writers: named tables, landing files and the zone lookup CSV."""
