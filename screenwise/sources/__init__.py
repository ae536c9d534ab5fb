"""Readers and writers: JSON reports and ledgers, sheet exports, positional records."""
