"""Readers for stored tables, raw report files and landed API payloads, and writers."""
