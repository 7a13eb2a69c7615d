"""Business reports on reps, customers and branches."""
