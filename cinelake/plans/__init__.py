"""The worked movie-ratings pipeline and its named jobs."""
