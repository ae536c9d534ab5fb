"""Column helpers shared by the operators: IEEE arithmetic, locale numbers, tickers, HTML."""
