"""Readers for registry exports, staged load files and loaded tables."""
