"""Readers and writers: tables, CSV delivery lines, delivery files and partitioned stores."""
