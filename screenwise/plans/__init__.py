"""Jobs that read the stored tables, compose operators and write their outputs."""
