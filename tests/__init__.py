"""Tests of the quoteflow library."""
