"""Analysis of user navigation between the pages of an app."""
