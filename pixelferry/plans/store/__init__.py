"""Queries over the store: enrichment, publishing, issue reports and audits."""
