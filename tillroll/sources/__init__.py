"""Readers and writers: the invoice-line log, the delivery feed and exports."""
