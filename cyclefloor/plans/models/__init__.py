"""Statistical models fitted to the rates and gaps."""
