"""Readers and writers: input tables, CSV exports, versioned output tables and replays."""
