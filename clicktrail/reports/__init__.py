"""Business reports on attribution, revenue and audience."""
