"""Readers and writers. Every reader uses an explicit schema."""
