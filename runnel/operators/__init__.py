"""Relational operators built from DataFrame calls: range windows, running
aggregates, as-of and interval joins, lateness, changelogs and top-k."""
