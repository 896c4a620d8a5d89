"""DataFrame -> DataFrame operators: page extracts, bonuses and the report,
history audits, league configurations, ratings and forecasts."""
