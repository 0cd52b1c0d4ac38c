"""Readers and writers: raw tables, the lake, the seed and the warehouse."""
