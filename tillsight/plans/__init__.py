"""Ready-to-run jobs over a folder of shop tables."""
