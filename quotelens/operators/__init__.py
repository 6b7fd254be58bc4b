"""DataFrame operators: periods, ranking, leaderboards, data quality, caps."""
