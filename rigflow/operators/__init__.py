"""DataFrame operators: recordings, features, labels, logger samples, models and reports."""
