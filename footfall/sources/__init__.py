"""Schemas and readers for input tables, landed feeds and relational databases."""
