"""strata: PySpark analytics for everyday data work at scale.

Modules:
    sources    table readers with declared schemas, CSV line parsing, HTML element extraction
    functions  Column expressions: tolerant number parsing, rates, text splitting, durations
    operators  reusable DataFrame operators: size-checked broadcast, peer filling,
               skew-safe running totals and previous-row lookups, correlation, integrity rules
    plans      domain jobs built from those operators (panel, housing, movies,
               listings, flight store audits, reports and loaders)
    streaming  Structured Streaming jobs (listing extraction into an append-only log)
"""

__version__ = "0.1.0"
