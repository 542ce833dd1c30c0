"""DataFrame-to-DataFrame operators: cleaning, snapshot diff, enrichment, ledgers, analytics."""
