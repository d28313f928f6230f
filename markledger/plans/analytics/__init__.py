"""Analytics jobs that extend the reports: score distributions, learner performance and module relationships."""
