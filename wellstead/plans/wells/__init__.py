"""Analytics on stored wells: by county, by operator and over time."""
