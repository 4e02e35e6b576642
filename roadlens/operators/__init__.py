"""DataFrame -> DataFrame steps: enforcement rules, cleaning, summaries and reports."""
