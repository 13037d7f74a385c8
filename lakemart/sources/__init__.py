"""Readers and writers: landing files, bronze appends, layer tables, layouts and JDBC."""
