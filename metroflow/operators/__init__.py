"""DataFrame-to-DataFrame jobs: aggregates, features, graphs, routing, models and forecasts."""
