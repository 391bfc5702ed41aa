"""ratewise: batch machine-learning analytics on Spark DataFrames.

Recommendation (matrix factorization, user-based collaborative filtering),
classification and regression, clustering, topic models, frequent patterns,
text features and matrix decompositions, together with the readers, splits,
joins and metrics around them.  Every job is a DataFrame plan or a
``pyspark.ml`` estimator; nothing is gathered on the driver except
model-sized results.
"""

__all__ = ["session", "tables"]
