"""Models for imputing missing flight data, forecasting and clustering airports."""
