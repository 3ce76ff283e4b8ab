"""Readers and writers: tables, XML documents, the quote service, JDBC and job state."""
