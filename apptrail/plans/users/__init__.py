"""User analytics: activity, retention, versions and profiles."""
