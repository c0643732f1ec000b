"""Spark jobs that load, link, validate, search and analyse a book catalog and a digital archive."""

from shelfwork.session import build_session
from shelfwork.sources.tables import open_tables

__all__ = ["build_session", "open_tables"]
