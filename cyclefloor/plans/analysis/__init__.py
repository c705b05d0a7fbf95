"""Business-cycle analysis of the estimates, within and across countries."""
