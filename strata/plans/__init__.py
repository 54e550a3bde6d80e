"""The movie-catalogue pipeline: raw -> silver -> gold, its questions, audits and jobs."""
