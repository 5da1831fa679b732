"""Readers for the landed tables: message topics, transfers, type upserts and change logs."""
