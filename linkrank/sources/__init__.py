"""Readers and writers for link lines, URL lines and saved rank states."""
