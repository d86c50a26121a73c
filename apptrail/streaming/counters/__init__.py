"""Running counts of app startups per city."""
