"""Column expressions: parsing, trimming, money rounding and validity rules."""
