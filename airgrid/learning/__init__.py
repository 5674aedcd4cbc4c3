"""Models for genre and duration prediction, delivery risk, channel clustering and recommendations."""
