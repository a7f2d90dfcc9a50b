"""Caption cleaning, label dictionary and time helpers as Spark column functions."""
