"""DataFrame-to-DataFrame steps over posts, searches, claims and spread."""
