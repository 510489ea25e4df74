"""Monthly production analysis: totals, trends, revisions and forecasts."""
