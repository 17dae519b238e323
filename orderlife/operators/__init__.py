"""DataFrame -> DataFrame operators: cleaning, fact, analyses, scoring, audits, dimensions."""
