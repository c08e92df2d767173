"""Graph algorithms for the hashtag co-occurrence network."""
