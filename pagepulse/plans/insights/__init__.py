"""Analytics on stored page creations by creator, domain and title."""
