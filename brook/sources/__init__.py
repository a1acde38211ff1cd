"""Readers: text files, roster lines, database tables and message streams."""
