"""Row preparation, TF-IDF features, classifiers and keyed upserts."""
