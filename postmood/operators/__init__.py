"""DataFrame transformations: selection rules, scoring, enrichment and reports."""
