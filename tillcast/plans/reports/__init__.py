"""Sales reports by product, time period and ingredient."""
