"""Statistical models of finishing speed, fitted on the cleaned results."""
