"""Models trained on warehouse data. Those with a cutoff train only on earlier data, so they can be backtested."""
