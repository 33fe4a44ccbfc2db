"""DataFrame transformations for weather data."""
