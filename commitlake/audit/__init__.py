"""Data quality audits: rule violations, incomplete loads, and data hidden or overwritten by the merge rules."""
