"""Parsers and writers for the raw text formats: sparse ``label id:value``
lines, dense comma-separated records and index lists with label files."""
