"""Readers and writers: declared table schemas, CSV round trips and report folders."""
