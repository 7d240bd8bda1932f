"""Dispatch report tables, page rendering, archiving and audits."""
