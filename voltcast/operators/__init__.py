"""Relational operators over many series; each takes and returns DataFrames."""
