"""Readers for captured payloads, timetable archives and directories of tables."""
