"""Text analysis of film review quotes: terms, similarity and fresh/rotten classification."""
