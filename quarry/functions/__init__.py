"""Column functions: numeral parsing, rounding, text cleaning, dates, and the
executor-side Porter stemmer and HTML extractor."""
