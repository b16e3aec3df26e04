"""Readers and parsers for stored feed payloads, scraper tables, timetables and files."""
