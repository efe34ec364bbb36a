"""Scans and sinks: ERP table snapshots, sheets, XML documents, translations."""
