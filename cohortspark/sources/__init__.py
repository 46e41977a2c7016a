"""Readers and writers for the tables, vocabularies and files of a study."""
