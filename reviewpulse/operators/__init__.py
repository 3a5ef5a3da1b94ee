"""Reusable DataFrame steps shared by the reports."""
