"""Readers for landed pages, chunk files and message topics."""
