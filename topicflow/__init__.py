"""Topic classification of social-media captions on Apache Spark.

Clean and tokenise captions, split labelled posts by a seeded hash, fit a
TF-IDF featuriser on the training side, train decision tree, random
forest, Naive Bayes and logistic regression classifiers, evaluate them on
the hold-out rows and label new posts with all four, in batch or as a
stream. See the README for the jobs and how to run them.
"""

__version__ = "0.1.0"
