"""Readers and writers: table folders, saved responses, scratch tables and live databases."""
