"""Data operators: DataFrame-to-DataFrame building blocks of the plans."""
